"""Column helpers for exact money arithmetic and timestamps.

Money stays in decimals end to end: sums and products of decimals are exact, so
results do not depend on row order or partitioning. Means are computed as
``sum / count`` in decimal and rounded once, half away from zero (Spark's
``round`` on decimals is HALF_UP, which is away from zero for negatives too).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL; other values, NULL included, pass through."""
    return F.when(~F.isnan(c), c)


def to_decimal(c: Column, precision: int, scale: int) -> Column:
    """Round a double to ``scale`` places into ``decimal(precision, scale)``.

    NaN and NULL give NULL, and so does a value that does not fit, so an ANSI
    session never fails on dirty input; callers that must reject such rows
    compare the input's nullness with the result's.
    """
    return nan_to_null(c).try_cast(T.DecimalType(precision, scale))


def truncate_to_long(c: Column) -> Column:
    """Drop any fraction toward zero (10.7 -> 10, -3.5 -> -3); NaN -> NULL."""
    return nan_to_null(c).try_cast(T.LongType())


def truncate_to_second(c: Column) -> Column:
    """Cut a ``timestamp_ntz`` to whole seconds without touching a time zone."""
    return F.make_timestamp_ntz(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), F.second(c)
    )


def exact_mean(total: Column, count: Column, places: int, out: T.DecimalType) -> Column:
    """Round ``total / count`` to ``places`` decimals, half away from zero.

    ``total`` is a decimal (or integer) sum, ``count`` an integer count; the
    quotient is taken in decimal with plenty of scale so that the single final
    rounding is exact. NULL when ``count`` is 0 or ``total`` is NULL.
    """
    # 20 integer digits and 18 decimals: the quotient keeps 18 places, so the
    # one rounding below sees the exact value unless it is within 1e-18 of a tie.
    num = total.cast(T.DecimalType(38, 18))
    den = count.cast(T.DecimalType(20, 0))
    return F.round(F.try_divide(num, F.when(den != 0, den)), places).cast(out)


def round_double(c: Column, places: int) -> Column:
    """Half-away-from-zero rounding of a double, identical on any SQL engine.

    ``sign(x) * floor(|x| * 10^n + 0.5) / 10^n``; adding 0.0 turns -0.0 into 0.0.
    """
    scale = float(10 ** places)
    return F.signum(c) * F.floor(F.abs(c) * scale + 0.5).cast("double") / scale + F.lit(0.0)
