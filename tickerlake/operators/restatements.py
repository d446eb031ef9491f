"""Daily portfolio values that changed after they were first reported, and why."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.operators import marts, positions
from tickerlake.operators.incremental import utc_day
from tickerlake.operators.staging import RAW_PRICES_CTE, RAW_TRADES_CTE, stage_prices, stage_trades

VALUE = "decimal(38,2)"


def reported_values(raw_trades: DataFrame, raw_prices: DataFrame) -> DataFrame:
    """Portfolio values as the night after each day reported them, from what was loaded by the end of the next day (UTC).

    A trade that came later counts from the first day whose report could know
    it: it joins the running total ahead of that day's own trades, and is not
    valued itself. So one running total serves the reports of all days.
    ``repriced_value`` takes the same trades with all bars.
    """
    loaded = utc_day(F.col("_loaded_at"))
    trades = stage_trades(raw_trades, carry=("_loaded_at",)).where(F.col("_loaded_at").isNotNull())
    known = trades.select(
        *positions.TRADE_COLUMNS, F.greatest("transaction_date", F.date_sub(loaded, 1)).alias("known_for"),
        F.when(F.col("transaction_type") == "BUY", F.col("shares_traded"))
        .when(F.col("transaction_type") == "SELL", -F.col("shares_traded")).alias("shares"))
    on_time = F.col("known_for") == F.col("transaction_date")
    held = positions.running_totals(known, positions.POSITION_KEYS, "known_for", [on_time.asc(), *positions.trade_order()], ["shares"])
    bars = stage_prices(raw_prices, carry=("_loaded_at",)).select(
        "ticker", F.col("price_date").alias("value_date"), "close_price",
        F.coalesce(loaded <= F.date_add("price_date", 1), F.lit(False)).alias("in_time"))
    valued = held.where(on_time & (F.col("running_shares") > 0)).select(
        "user_id", "ticker", F.col("transaction_date").alias("value_date"), "running_shares")
    marked = (positions.meet_bars(valued, bars, trades)
              .withColumn("worth", F.round(F.col("running_shares").cast("bigint") * F.col("close_price"), 2).cast(VALUE)))
    first = F.when(F.col("in_time"), F.col("worth"))
    stocks = marked.groupBy("user_id", "ticker", "value_date").agg(
        F.sum(first).alias("reported_value"), F.bool_or("in_time").alias("in_time"), F.sum("worth").alias("repriced_value"))
    return positions.dealt(stocks, trades, "user_id", "value_date").groupBy("user_id", "value_date").agg(
        F.sum("reported_value").cast(VALUE).alias("reported_value"), F.count_if("in_time").alias("_stocks"),
        F.sum("repriced_value").cast(VALUE).alias("repriced_value")).select(
            "user_id", "value_date", "reported_value", F.nullif("_stocks", F.lit(0)).alias("reported_stocks"), "repriced_value")


def value_restatements(raw_trades: DataFrame, raw_prices: DataFrame) -> DataFrame:
    """Users' days whose portfolio value or number of stocks is no longer as first reported.

    ``change_by_bars`` comes from late and restated bars, ``change_by_trades``
    from late trades; together they make the whole change. A state that lacks
    the day has NULLs and counts 0.
    """
    current = marts.fct_daily_portfolio_value(stage_trades(raw_trades), stage_prices(raw_prices)).select(
        "user_id", "value_date", F.col("total_portfolio_value").alias("current_value"), F.col("stocks_held").alias("current_stocks"))
    both = reported_values(raw_trades, raw_prices).join(current, ["user_id", "value_date"], "full")
    reported, repriced, now = (F.coalesce(c, F.lit(0).cast(VALUE)) for c in ("reported_value", "repriced_value", "current_value"))
    same = F.col("reported_value").eqNullSafe(F.col("current_value")) & F.col("reported_stocks").eqNullSafe(F.col("current_stocks"))
    return both.where(~same).select(
        "user_id", "value_date", "reported_value", "current_value", "reported_stocks", "current_stocks",
        (repriced - reported).cast(VALUE).alias("change_by_bars"), (now - repriced).cast(VALUE).alias("change_by_trades"))


# Reference SQL (DuckDB): every report's running shares are summed anew from the trades that it could know.
VALUE_RESTATEMENTS_SQL = "WITH" + RAW_PRICES_CTE + "," + RAW_TRADES_CTE + """,
trades AS (
    SELECT CAST(date AS DATE) AS transaction_date, user_id, ticker, action AS transaction_type, shares AS shares_traded,
           price AS price_per_share, value AS trade_value, CAST(_loaded_at AT TIME ZONE 'UTC' AS DATE) AS loaded_on
    FROM raw_trades
    WHERE date IS NOT NULL AND user_id IS NOT NULL AND ticker IS NOT NULL AND shares > 0 AND price > 0
),
bars AS (
    SELECT CAST(date AS DATE) AS value_date, ticker, close, CAST(_loaded_at AT TIME ZONE 'UTC' AS DATE) AS loaded_on
    FROM raw_prices WHERE date IS NOT NULL AND ticker IS NOT NULL AND close > 0
),
days AS (SELECT DISTINCT user_id, ticker, transaction_date AS value_date FROM trades),
known AS (
    SELECT t.*, value_date, is_current
    FROM trades t JOIN days USING (user_id, ticker) CROSS JOIN (VALUES (true), (false)) s(is_current)
    WHERE transaction_date <= value_date AND (is_current OR loaded_on <= value_date + 1)
),
held AS (
    SELECT *, sum(CASE transaction_type WHEN 'BUY' THEN shares_traded WHEN 'SELL' THEN -shares_traded END) OVER (
        PARTITION BY is_current, user_id, ticker, value_date ORDER BY """ + positions.TRADE_ORDER_SQL + """
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS shares_held
    FROM known
),
marked AS (
    SELECT h.user_id, h.ticker, h.value_date, is_current, b.loaded_on <= h.value_date + 1 AS in_time,
           CAST(shares_held * close AS DECIMAL(38,2)) AS worth
    FROM held h JOIN bars b ON h.ticker = b.ticker AND h.value_date = b.value_date
    WHERE h.transaction_date = h.value_date AND shares_held > 0
),
states AS (
    SELECT user_id, value_date,
           sum(worth) FILTER (WHERE NOT is_current AND in_time) AS reported_value,
           sum(worth) FILTER (WHERE is_current) AS current_value,
           nullif(count(DISTINCT ticker) FILTER (WHERE NOT is_current AND in_time), 0) AS reported_stocks,
           nullif(count(DISTINCT ticker) FILTER (WHERE is_current), 0) AS current_stocks,
           coalesce(sum(worth) FILTER (WHERE NOT is_current), 0) AS repriced_value
    FROM marked GROUP BY ALL
)
SELECT user_id, value_date, reported_value, current_value, reported_stocks, current_stocks,
       repriced_value - coalesce(reported_value, 0) AS change_by_bars,
       coalesce(current_value, 0) - repriced_value AS change_by_trades
FROM states
WHERE reported_value IS DISTINCT FROM current_value OR reported_stocks IS DISTINCT FROM current_stocks"""
