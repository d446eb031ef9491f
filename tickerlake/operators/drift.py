"""Loads whose values have shifted against all loads before.

Each load leaves a summary with a quantile sketch of every watched column. The
sketches of earlier loads are merged for the bounds that a load is judged by, so
only the load itself is read again. Sketches are random within their error,
hence bounds are stored before anything is compared with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.operators.incremental import utc_day
from tickerlake.session import materialize

WATCHED = {"prices": ("close", "volume"), "trades": ("shares", "price", "value")}
SKETCH_SIZE = 4096  # rank error below 0.1%
OUTER = 0.01  # share of earlier values beyond each bound
MOST_OUTSIDE = 0.2
KEY = ["feed", "load_day", "column_name"]


def load_values(raw: DataFrame, feed: str) -> DataFrame:
    """The watched columns of a loaded raw table, one row per value: feed, load_day, column_name, value."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in WATCHED[feed]])
    return raw.select(F.lit(feed).alias("feed"), utc_day(F.col("_loaded_at")).alias("load_day"), F.inline(cells))


def load_summaries(values: DataFrame) -> DataFrame:
    """Number and quantile sketch of each load's values that aren't NULL."""
    return values.groupBy(*KEY).agg(
        F.count("value").alias("values_checked"), F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("sketch"))


def load_drift(values: DataFrame, summaries: DataFrame) -> DataFrame:
    """Judge every load by the 1st and 99th percentile of all earlier ones: 'NEW' without any, 'DRIFT' if
    more than a fifth of its values lie outside, else 'OK'. ``summaries`` is a stored table with a row per load."""
    earlier = Window.partitionBy("feed", "column_name").orderBy("load_day").rowsBetween(Window.unboundedPreceding, -1)
    known = summaries.select(
        *KEY, "values_checked", F.sum("values_checked").over(earlier).alias("n"),
        F.kll_merge_agg_double("sketch").over(earlier).alias("merged"))
    bounds = materialize(known.select(*KEY, "values_checked", *[
        F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("merged", F.lit(rank))).alias(name)
        for name, rank in (("low_bound", OUTER), ("high_bound", 1 - OUTER))]))
    outside = (values.join(bounds, KEY).where("value < low_bound OR value > high_bound")
               .groupBy(*KEY).agg(F.count("*").alias("values_outside")))
    judged = bounds.join(outside, KEY, "left").withColumn("values_outside", F.coalesce("values_outside", F.lit(0).cast("bigint")))
    return judged.select(
        *KEY, "values_checked", "low_bound", "high_bound", "values_outside",
        F.when(F.col("low_bound").isNull(), "NEW")
        .when(F.col("values_outside") > MOST_OUTSIDE * F.col("values_checked"), "DRIFT").otherwise("OK").alias("status"))
