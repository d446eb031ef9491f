"""Running positions and cash flows over the trade ledger.

A running sum over one account's whole history is a prefix sum, and a naive
window partitioned by ``(user_id, ticker)`` puts a hot account's whole history
in one task. Accounts that fit in a task are summed that way, dealt to as many
tasks as the table needs (:func:`by_size`). The trades of larger ones are put
in order and cut into slices of about equal size (:func:`numbered_totals`),
wherever an account, a day or a group of copies may begin or end. Each slice is
summed on its own; an account that goes on in the next slice carries its total
over.

End-of-day figures need only the day totals, so :func:`day_end_totals`
reduces the trades map-side before any shuffle.

Trade order within one user and ticker is fixed (the source orders by date
alone): date; then type 'BUY', 'SELL', other texts, NULL; then shares,
value (NULL first) and price. Rows tied on all of these are whole-row copies,
so the output does not depend on which copy comes first.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake import schemas
from tickerlake.session import materialize

#: Rows that a task puts in order. An entity with more is cut into slices.
TASK_ROWS = 200_000
#: Up to so many bars are sent whole to every executor.
FEW_BARS = 500_000
POSITION_KEYS = ["user_id", "ticker"]
TRADE_COLUMNS = ["user_id", "ticker", "transaction_date", "transaction_type",
                 "shares_traded", "price_per_share", "trade_value"]


def trade_order() -> list[Column]:
    """Sort order of one user's trades in one ticker within a day."""
    t = F.col("transaction_type")
    side = F.when(t == "BUY", 0).when(t == "SELL", 1).when(t.isNotNull(), 2).otherwise(3)
    return [side.asc(), t.asc_nulls_last(), F.col("shares_traded").asc_nulls_first(),
            F.col("trade_value").asc_nulls_first(), F.col("price_per_share").asc_nulls_first()]


def _signed_shares() -> Column:
    t, q = F.col("transaction_type"), F.col("shares_traded")
    return F.when(t == "BUY", q).when(t == "SELL", -q)


def _side_value(side: str) -> Column:
    v = F.coalesce(F.col("trade_value"), F.lit(0).cast(schemas.STAGED_MONEY))
    return F.when(F.col("transaction_type") == side, v).otherwise(F.lit(0).cast(schemas.STAGED_MONEY))


def combine(*parts: Column) -> Column:
    """Sum of the non-NULL parts; NULL only when every part is NULL."""
    all_null = None
    total = F.lit(0)
    for p in parts:
        all_null = p.isNull() if all_null is None else all_null & p.isNull()
        total = total + F.coalesce(p, F.lit(0))
    return F.when(all_null, F.lit(None)).otherwise(total)


def _tasks(df: DataFrame, rows: int) -> int:
    return max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(rows / TASK_ROWS))


def dealt(df: DataFrame, trades: DataFrame, *keys: str) -> DataFrame:
    """``df``, with a row for each of ``trades`` at most, dealt by ``keys`` to as many tasks as their number asks for."""
    return df.repartition(_tasks(df, trades.count()), *keys)


def by_size(df: DataFrame, entity: list[str], work: Callable[[DataFrame, bool], DataFrame],
            counted: DataFrame | None = None) -> DataFrame:
    """``work(rows, True)`` for all entities that fit in a task and ``work(rows, False)`` for larger ones, together.

    The former come dealt by entity, so windows over it, or over it and more
    columns, need no further shuffle. The number of tasks follows the number of
    rows: what one task sorts stays the same however large the table is. The
    rows are counted in ``counted``, if given: a table with at least as many
    rows of each entity that takes less work than ``df``.
    """
    large = F.col("_rows") > TASK_ROWS
    sizes = materialize((df if counted is None else counted).groupBy(*entity).agg(F.count("*").alias("_rows")).groupBy(
        large.alias("_large"), *[F.when(large, F.col(c)).alias(c) for c in entity]).agg(F.sum("_rows").alias("_rows")))
    rows = dict(sizes.groupBy("_large").agg(F.sum("_rows")).collect())
    few, named = df, F.broadcast(sizes.where("_large").select(*entity))
    if True in rows:
        few = df.join(named, entity, "left_anti")
    done = work(few.repartition(_tasks(df, rows.get(False, 0)), *entity), True)
    return done.unionByName(work(df.join(named, entity, "left_semi"), False)) if True in rows else done


def sliced(df: DataFrame, *order: Column) -> DataFrame:
    """``df`` in ``order``, cut into slices of about equal size and stored with the number of each row's ``_slice``."""
    return materialize(df.repartitionByRange(*order).withColumn("_slice", F.spark_partition_id()))


def carry_last(df: DataFrame, entity: list[str], order: list[str], value: str, fits: bool = False) -> DataFrame:
    """Fill NULLs of ``value`` from the entity's last row before that has one, rows ordered by ``order``.

    An entity may go on through many slices; each but the first receives the
    last value from before it, at most one row per slice. With ``fits``, every
    entity fits in a task and none is cut.
    """
    if fits:
        so_far = Window.partitionBy(*entity).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return df.withColumn(value, F.last(value, ignorenulls=True).over(so_far))
    placed = sliced(df, *[F.col(c) for c in [*entity, *order]])
    part = ["_slice", *entity]
    upto = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    slices = Window.partitionBy(*entity).orderBy("_slice")
    ends = placed.groupBy(*part).agg(F.max_by(value, F.when(F.col(value).isNotNull(), F.struct(*order))).alias("_end"))
    carried = (ends.select(*part, F.lag("_slice").over(slices).alias("_last"),
                           F.last("_end", ignorenulls=True)
                           .over(slices.rowsBetween(Window.unboundedPreceding, -1)).alias("_carried"))
               .where(F.col("_last").isNotNull()))
    rows = placed.withColumn("_own", F.last(value, ignorenulls=True).over(upto))
    return rows.join(F.broadcast(carried), part, "left").select(
        *[F.coalesce("_own", "_carried").alias(c) if c == value else c for c in df.columns])


def numbered_totals(df: DataFrame, entity: list[str], day: str, order: list[Column],
                    measures: list[str]) -> DataFrame:
    """:func:`running_totals` of entities of any size, with a column ``_row`` that tells copies apart.

    The rows are range-partitioned by entity, day, ``order`` and row number and
    stored with the number of their slice, so any entity, day or group of
    copies may be spread over many tasks. Only the entity that goes on from one
    slice to the next needs a carry: at most one row per slice, which is what
    gets broadcast.
    """
    along = [F.col(day), *order, F.col("_row")]
    placed = sliced(df.withColumn("_row", F.monotonically_increasing_id()), *[F.col(c) for c in entity], *along)
    part = ["_slice", *entity]
    so_far = Window.partitionBy(*part).orderBy(*along).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    slices = Window.partitionBy(*entity).orderBy("_slice")
    earlier = slices.rowsBetween(Window.unboundedPreceding, -1)
    carried = (placed.groupBy(*part).agg(*[F.sum(m).alias(f"_sum_{m}") for m in measures])
               .select(*part, F.lag("_slice").over(slices).alias("_last"),
                       *[F.sum(f"_sum_{m}").over(earlier).alias(f"_carried_{m}") for m in measures])
               .where(F.col("_last").isNotNull()))
    rows = placed.select("*", *[F.sum(m).over(so_far).alias(f"_own_{m}") for m in measures])
    return rows.join(F.broadcast(carried), part, "left").select(
        *df.columns, "_row",
        *[combine(F.col(f"_carried_{m}"), F.col(f"_own_{m}")).alias(f"running_{m}") for m in measures])


def totals_of(df: DataFrame, entity: list[str], day: str, order: list[Column], measures: list[str],
              fits: bool) -> DataFrame:
    """:func:`running_totals` for rows whose entities are known to fit in a task, or not to."""
    if not fits:
        return numbered_totals(df, entity, day, order, measures).drop("_row")
    so_far = Window.partitionBy(*entity).orderBy(day, *order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.select("*", *[F.sum(m).over(so_far).alias(f"running_{m}") for m in measures])


def running_totals(df: DataFrame, entity: list[str], day: str, order: list[Column],
                   measures: list[str]) -> DataFrame:
    """Add ``running_<m>`` for every measure column ``m``: its sum over this row
    and every earlier row of the same entity, rows ordered by ``day`` then
    ``order``. A sum over only NULLs is NULL, as in SQL. Rows that ``order``
    ties must be whole-row copies; each takes its own turn."""
    return by_size(df, entity, lambda rows, fits: totals_of(rows, entity, day, order, measures, fits))


def day_end_totals(df: DataFrame, entity: list[str], day: str, measures: list[str]) -> DataFrame:
    """Per ``(entity..., day)``: each measure's running sum through the end of
    that day (``running_<m>``) and the running row count (``running_rows``).

    Only the day-level table is windowed; the trades themselves are reduced by
    a map-side partial aggregation before any shuffle.
    """
    grain = entity + [day]
    day_level = df.groupBy(*grain).agg(
        F.count(F.lit(1)).alias("_day_rows"), *[F.sum(m).alias(f"_day_{m}") for m in measures])
    upto = Window.partitionBy(*entity).orderBy(day).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return day_level.select(
        *grain,
        *[F.sum(f"_day_{m}").over(upto).alias(f"running_{m}") for m in measures],
        F.sum("_day_rows").over(upto).alias("running_rows"))


def _with_measures(trades: DataFrame) -> DataFrame:
    return trades.select(
        *TRADE_COLUMNS,
        _signed_shares().alias("shares"),
        _side_value("BUY").alias("cost"),
        _side_value("SELL").alias("proceeds"),
        F.when(F.col("transaction_type") == "SELL", F.col("shares_traded")).otherwise(0).alias("sold"))


def day_totals(trades: DataFrame) -> DataFrame:
    """Shares gained, money spent on buys and received from sells per user, ticker and trade day."""
    return _with_measures(trades).groupBy(*POSITION_KEYS, "transaction_date").agg(
        *[F.sum(m).alias(m) for m in ("shares", "cost", "proceeds")])


def running_book(trades: DataFrame) -> DataFrame:
    """Every staged trade with the user's running shares, cost basis and sell
    proceeds in its ticker, after the trade."""
    book = running_totals(_with_measures(trades), POSITION_KEYS, "transaction_date",
                          trade_order(), ["shares", "cost", "proceeds"])
    return book.select(
        *TRADE_COLUMNS,
        F.col("running_shares").cast("bigint").alias("cumulative_shares"),
        F.col("running_cost").cast(schemas.RUNNING_MONEY).alias("cumulative_cost_basis"),
        F.col("running_proceeds").cast(schemas.RUNNING_MONEY).alias("cumulative_sell_proceeds"),
        F.col("shares").alias("_signed_shares"))


def running_position(trades: DataFrame) -> DataFrame:
    """Running share count per user and ticker after every staged trade.

    'BUY' adds, 'SELL' subtracts, other types add nothing; NULL until the
    first BUY or SELL. Short (negative) positions are kept.
    """
    return running_book(trades).select(*TRADE_COLUMNS, "cumulative_shares")


def running_cash_flows(trades: DataFrame) -> DataFrame:
    """Running money spent on buys and received from sells, per user and
    ticker, after every staged trade. Both start at 0; selling never lowers
    the cost basis; a NULL value counts 0."""
    return running_book(trades).select(
        *TRADE_COLUMNS, "cumulative_cost_basis", "cumulative_sell_proceeds")


def end_of_day_position(trades: DataFrame, sold: bool = False) -> DataFrame:
    """One row per user, ticker and trade day: shares, cost basis and sell
    proceeds after the day's last trade, and the number of trades so far.
    With ``sold``, ``shares_sold`` counts all shares sold so far."""
    eod = day_end_totals(_with_measures(trades), POSITION_KEYS, "transaction_date",
                         ["shares", "cost", "proceeds", *["sold"] * sold])
    return eod.select(
        "user_id", "ticker", "transaction_date",
        F.col("running_shares").cast("bigint").alias("cumulative_shares"),
        F.col("running_cost").cast(schemas.RUNNING_MONEY).alias("cumulative_cost_basis"),
        F.col("running_proceeds").cast(schemas.RUNNING_MONEY).alias("cumulative_sell_proceeds"),
        F.col("running_rows").cast("bigint").alias("trade_count"),
        *[F.col("running_sold").cast("bigint").alias("shares_sold")] * sold)


def bars_by_day(prices: DataFrame) -> DataFrame:
    """Staged bars keyed for a same-day join: ticker, value_date, close_price."""
    return prices.select("ticker", F.col("price_date").alias("value_date"), "close_price")


def meet_bars(held: DataFrame, bars: DataFrame, trades: DataFrame) -> DataFrame:
    """``held`` with the ``bars`` of the same ticker and ``value_date``.

    Of the staged ``trades``, each has one row in ``held`` at most. Their
    number tells how many tasks the join needs when the bars are many, so what
    one task sorts, and sums up afterwards, does not grow with the table.
    """
    day = ["ticker", "value_date"]
    if bars.limit(FEW_BARS + 1).count() <= FEW_BARS:
        return held.join(F.broadcast(bars), day)
    counted = trades.select("ticker", F.col("transaction_date").alias("value_date"))
    return by_size(held, day, lambda rows, _: rows.join(bars, day), counted)


def mark_to_close(positions: DataFrame, prices: DataFrame, trades: DataFrame) -> DataFrame:
    """Value every running position of ``trades`` at its ticker's close on the same day.

    Inner equi-join on ticker and exact day: a position with no bar that day
    drops out, a day with two bars gives two rows. No filter on the position;
    each caller applies its own.
    """
    pos = positions.withColumnRenamed("transaction_date", "value_date")
    joined = meet_bars(pos, bars_by_day(prices), trades)
    return joined.select(
        "user_id", "ticker", "value_date", "cumulative_shares", "close_price",
        F.round(F.col("cumulative_shares") * F.col("close_price"), 2)
        .cast("decimal(38,2)").alias("position_value"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB). ``stg_trades`` and ``stg_prices`` come from the
# staging CTEs; this is the plain single-window formulation.

TRADE_ORDER_SQL = """
    transaction_date,
    CASE WHEN transaction_type = 'BUY' THEN 0 WHEN transaction_type = 'SELL' THEN 1
         WHEN transaction_type IS NOT NULL THEN 2 ELSE 3 END,
    transaction_type NULLS LAST, shares_traded NULLS FIRST, trade_value NULLS FIRST,
    price_per_share NULLS FIRST"""

RUNNING_BOOK_CTE = """,
book AS (
    SELECT user_id, ticker, transaction_date, transaction_type, shares_traded,
           price_per_share, trade_value,
           CAST(sum(CASE WHEN transaction_type = 'BUY' THEN shares_traded
                         WHEN transaction_type = 'SELL' THEN -shares_traded END)
                OVER w AS BIGINT) AS cumulative_shares,
           CAST(sum(CASE WHEN transaction_type = 'BUY' THEN coalesce(trade_value, 0) ELSE 0 END)
                OVER w AS DECIMAL(38,4)) AS cumulative_cost_basis,
           CAST(sum(CASE WHEN transaction_type = 'SELL' THEN coalesce(trade_value, 0) ELSE 0 END)
                OVER w AS DECIMAL(38,4)) AS cumulative_sell_proceeds,
           count(*) OVER w AS trade_count
    FROM stg_trades
    WINDOW w AS (PARTITION BY user_id, ticker ORDER BY """ + TRADE_ORDER_SQL + """
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)"""

END_OF_DAY_CTE = RUNNING_BOOK_CTE + """,
eod AS (
    SELECT user_id, ticker, transaction_date, cumulative_shares, cumulative_cost_basis,
           cumulative_sell_proceeds, trade_count
    FROM (SELECT *, max(trade_count) OVER (PARTITION BY user_id, ticker, transaction_date) AS last_count
          FROM book)
    WHERE trade_count = last_count
)"""

MARK_TO_CLOSE_CTE = """,
marked AS (
    SELECT b.user_id, b.ticker, b.transaction_date AS value_date, b.cumulative_shares,
           p.close_price,
           CAST(round(b.cumulative_shares * p.close_price, 2) AS DECIMAL(38,2)) AS position_value
    FROM book b JOIN stg_prices p ON b.ticker = p.ticker AND b.transaction_date = p.price_date
)"""


def _position_sql():
    from tickerlake.operators.staging import STAGED_PRICES_CTE, STAGED_TRADES_CTE

    head = "WITH" + STAGED_TRADES_CTE + RUNNING_BOOK_CTE
    running = head + """
SELECT user_id, ticker, transaction_date, transaction_type, shares_traded, price_per_share,
       trade_value, cumulative_shares FROM book"""
    flows = head + """
SELECT user_id, ticker, transaction_date, transaction_type, shares_traded, price_per_share,
       trade_value, cumulative_cost_basis, cumulative_sell_proceeds FROM book"""
    eod = "WITH" + STAGED_TRADES_CTE + END_OF_DAY_CTE + """
SELECT user_id, ticker, transaction_date, cumulative_shares, cumulative_cost_basis,
       cumulative_sell_proceeds, CAST(trade_count AS BIGINT) AS trade_count FROM eod"""
    marked = "WITH" + STAGED_PRICES_CTE + "," + STAGED_TRADES_CTE + RUNNING_BOOK_CTE + MARK_TO_CLOSE_CTE + """
SELECT * FROM marked"""
    return running, flows, eod, marked


RUNNING_POSITION_SQL, RUNNING_CASH_FLOWS_SQL, END_OF_DAY_POSITION_SQL, MARK_TO_CLOSE_SQL = _position_sql()
