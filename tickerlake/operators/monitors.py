"""Health monitors over the staged and mart tables.

Seven dashboard monitors (row counts, freshness, missing tickers, price
anomalies, top users, daily completeness, trade summary) plus the duplicate
finders. Texts are compared exactly: ' ABC', 'abc' and 'ABC' are different
tickers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.functions.numeric import exact_mean
from tickerlake.operators.common import distinct_values, latest_rows, small_side, top_k

FRESH = "FRESH ✓"
STALE = "STALE ⚠"
PRESENT = "PRESENT ✓"
MISSING = "MISSING ✗"
INCOMPLETE = "INCOMPLETE ✗"


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, row_count)`` per named table, ordered by name.

    The counts are one-row aggregates combined with ``unionByName``, so they
    run as one job with a branch per table.
    """
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("table_name")


def _as_of(as_of) -> Column:
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, (dt.date, str)):
        return F.lit(as_of).cast("date")
    return as_of


def data_freshness(prices: DataFrame, as_of=None, max_age: int = 2) -> DataFrame:
    """Per ticker: latest staged day, its age in calendar days at ``as_of``
    (the current date when not given), and 'STALE ⚠' when older than
    ``max_age`` days, else 'FRESH ✓'."""
    latest = prices.groupBy("ticker").agg(F.max("price_date").alias("latest_date"))
    return freshness_status(latest, as_of, max_age).orderBy("ticker")


def freshness_status(latest: DataFrame, as_of=None, max_age: int = 2) -> DataFrame:
    """Age and status columns for ``(ticker, latest_date)`` rows."""
    age = F.datediff(_as_of(as_of), F.col("latest_date")).cast("int")
    return latest.select(
        "ticker", "latest_date", age.alias("days_since_update"),
        F.when(age > max_age, F.lit(STALE)).otherwise(F.lit(FRESH)).alias("freshness_status"))


def missing_tickers(prices: DataFrame, expected: DataFrame) -> DataFrame:
    """For each expected ticker: 'PRESENT ✓' if a staged row carries exactly
    that text, else 'MISSING ✗'; ordered by ticker.

    The expected list is a small broadcast side (checked), so the staged
    table is only semi-joined and reduced to at most one row per expected
    ticker before any shuffle.
    """
    wanted = expected.select("ticker").distinct()
    present = (prices.select("ticker").join(small_side(wanted), "ticker", "left_semi")
               .distinct().withColumn("_present", F.lit(True)))
    return (wanted.join(present, "ticker", "left")
            .select("ticker", F.when(F.col("_present"), F.lit(PRESENT)).otherwise(F.lit(MISSING))
                    .alias("status"))
            .orderBy("ticker"))


def close_to_close(prices: DataFrame) -> DataFrame:
    """Each distinct ``(ticker, price_date, close_price)`` of the staged bars
    with the previous close of its ticker and the rounded percent change,
    bars of a ticker ordered by day then close.

    Further bars with the same day and close follow their twin directly, so
    their change is exactly 0; reducing the bars to distinct closes first
    (combined map-side) therefore loses no move above a non-negative
    threshold, and a ticker's window holds at most one row per distinct
    close and day however often a bar was loaded.
    """
    w = Window.partitionBy("ticker").orderBy("price_date", "close_price")
    prev = F.lag("close_price").over(w)
    closes = prices.select("price_date", "ticker", "close_price").distinct()
    return closes.select("price_date", "ticker", "close_price", prev.alias("prev_close")).select(
        "*", pct_change(F.col("close_price"), F.col("prev_close")).alias("pct_change"))


def pct_change(close: Column, prev: Column) -> Column:
    """``(close - prev) / prev * 100`` rounded to 2 places, exact decimal."""
    hundred = F.lit(100).cast(T.DecimalType(3, 0))
    ratio = F.try_divide((close - prev).cast(T.DecimalType(21, 12)) * hundred, F.when(prev != 0, prev))
    return F.round(ratio, 2).cast(T.DecimalType(20, 2))


def price_anomalies(prices: DataFrame, threshold: float = 20) -> DataFrame:
    """Bars whose close moved more than ``threshold`` (>= 0) percent from the
    ticker's previous staged bar, whatever the gap in days, largest first.

    The window is partitioned by ticker over distinct closes per day, so a
    partition is bounded by the calendar (times restatements), not by how
    many times bars were loaded.
    """
    if threshold < 0:
        raise ValueError("threshold must not be negative")
    moves = close_to_close(prices)
    return (moves.where(F.abs(F.col("pct_change")) > F.lit(threshold))
            .orderBy(F.abs(F.col("pct_change")).desc(), "ticker", "price_date"))


def latest_snapshot(portfolio_value: DataFrame) -> DataFrame:
    """Daily portfolio values on the table-wide latest value date."""
    return latest_rows(portfolio_value, "value_date")


def top_users(portfolio_value: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest portfolio values on the latest date, ties broken by
    user id, with ``rank`` = 1 + the number of strictly higher values.

    Taking the first ``k`` rows is a top-k (``TakeOrderedAndProject``), so no
    global sort runs; ranks inside that sorted prefix equal global ranks.
    """
    top = top_k(latest_snapshot(portfolio_value),
                [F.col("total_portfolio_value").desc(), F.col("user_id").asc()], k)
    w = Window.orderBy(F.col("total_portfolio_value").desc())
    return top.select("*", F.rank().over(w).cast("int").alias("rank")).orderBy("rank", "user_id")


def daily_completeness(prices: DataFrame, expected: DataFrame, limit: int = 20) -> DataFrame:
    """The ``limit`` latest days on which fewer than all expected tickers
    have a staged bar; days without any staged row never appear."""
    wanted = expected.select("ticker").distinct()
    n_expected = wanted.agg(F.count(F.lit(1))).scalar()
    flagged = prices.select("price_date", "ticker").join(
        small_side(wanted.withColumn("_expected", F.lit(True))), "ticker", "left")
    per_day = flagged.groupBy("price_date").agg(
        F.count_distinct(F.when(F.col("_expected"), F.col("ticker"))).cast("bigint").alias("tickers_loaded"))
    short = per_day.where(F.col("tickers_loaded") < n_expected)
    return top_k(short, [F.col("price_date").desc()], limit).select(
        "price_date", "tickers_loaded", F.lit(INCOMPLETE).alias("status"))


def transaction_summary(trades: DataFrame) -> DataFrame:
    """Per transaction type text (NULL its own group): trade count, total
    value, average value over non-NULL values and average shares, at 2 places."""
    d2 = T.DecimalType(38, 2)
    return trades.groupBy("transaction_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("trade_count"),
        F.round(F.sum("trade_value"), 2).cast(d2).alias("total_value"),
        exact_mean(F.sum("trade_value"), F.count("trade_value"), 2, d2).alias("avg_trade_value"),
        exact_mean(F.sum("shares_traded"), F.count("shares_traded"), 2, d2).alias("avg_shares"),
    ).orderBy(F.col("transaction_type").asc_nulls_last())


def distinct_tickers(prices: DataFrame) -> DataFrame:
    """The distinct ticker texts of the staged prices."""
    return distinct_values(prices, "ticker")


def duplicate_bar_keys(prices: DataFrame) -> DataFrame:
    """Staging keys ``(price_date, ticker)`` held by two or more bars, with the
    number of distinct non-NULL closes among them."""
    return (prices.groupBy("price_date", "ticker")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_distinct("close_price").alias("distinct_closes"))
            .where(F.col("row_count") >= 2))


def duplicate_trade_keys(trades: DataFrame,
                         keys=("transaction_date", "user_id", "ticker", "transaction_type")) -> DataFrame:
    """Merge keys held by two or more staged trades: how many rows, and how
    many of them equal another row in every column.

    Whole-row copies are counted by a first aggregation over all columns
    (map-side combined), then rolled up to the key.
    """
    copies = trades.groupBy(*trades.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (copies.groupBy(*keys)
            .agg(F.sum("_n").cast("bigint").alias("row_count"),
                 F.sum(F.when(F.col("_n") >= 2, F.col("_n")).otherwise(0)).cast("bigint")
                 .alias("identical_rows"))
            .where(F.col("row_count") >= 2))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), built on the staging and mart CTEs.

def _sql():
    from tickerlake.operators import positions
    from tickerlake.operators.staging import STAGED_PRICES_CTE, STAGED_TRADES_CTE

    pct = """CASE WHEN prev_close IS NOT NULL THEN
        CAST(CAST(sign((close_price - prev_close) * prev_close) *
             ((2 * abs(10000 * CAST((close_price - prev_close) * 100 AS HUGEINT)) + abs(CAST(prev_close * 100 AS HUGEINT)))
              // (2 * abs(CAST(prev_close * 100 AS HUGEINT)))) AS DECIMAL(30,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(20,2))
        END"""
    anomalies = "WITH" + STAGED_PRICES_CTE + """,
lagged AS (
    SELECT price_date, ticker, close_price,
           lag(close_price) OVER (PARTITION BY ticker ORDER BY price_date, close_price) AS prev_close
    FROM stg_prices
),
moves AS (SELECT *, """ + pct + """ AS pct_change FROM lagged)
SELECT * FROM moves WHERE abs(pct_change) > 20
ORDER BY abs(pct_change) DESC, ticker, price_date"""

    freshness = "WITH" + STAGED_PRICES_CTE + """
SELECT ticker, max(price_date) AS latest_date,
       CAST(DATE '2025-01-03' - max(price_date) AS INTEGER) AS days_since_update,
       CASE WHEN DATE '2025-01-03' - max(price_date) > 2 THEN 'STALE ⚠' ELSE 'FRESH ✓' END AS freshness_status
FROM stg_prices GROUP BY ticker ORDER BY ticker"""

    missing = "WITH" + STAGED_PRICES_CTE + """
SELECT w.ticker, CASE WHEN EXISTS (SELECT 1 FROM stg_prices p WHERE p.ticker = w.ticker)
                      THEN 'PRESENT ✓' ELSE 'MISSING ✗' END AS status
FROM (SELECT DISTINCT ticker FROM watchlist) w ORDER BY w.ticker"""

    completeness = "WITH" + STAGED_PRICES_CTE + """
SELECT price_date,
       CAST(count(DISTINCT CASE WHEN ticker IN (SELECT ticker FROM watchlist) THEN ticker END) AS BIGINT) AS tickers_loaded,
       'INCOMPLETE ✗' AS status
FROM stg_prices GROUP BY price_date
HAVING count(DISTINCT CASE WHEN ticker IN (SELECT ticker FROM watchlist) THEN ticker END)
       < (SELECT count(DISTINCT ticker) FROM watchlist)
ORDER BY price_date DESC LIMIT 20"""

    def mean2(units: str, count: str) -> str:
        k = f"CAST({units} AS HUGEINT)"
        return (f"CASE WHEN {count} > 0 THEN CAST(CAST(sign({k}) * ((2 * abs({k}) + {count}) // (2 * {count}))"
                f" AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(38,2)) END")

    summary = "WITH" + STAGED_TRADES_CTE + """
SELECT transaction_type, CAST(count(*) AS BIGINT) AS trade_count,
       CAST(round(sum(trade_value), 2) AS DECIMAL(38,2)) AS total_value,
       """ + mean2("sum(trade_value) * 100", "count(trade_value)") + """ AS avg_trade_value,
       """ + mean2("sum(shares_traded) * 100", "count(shares_traded)") + """ AS avg_shares
FROM stg_trades GROUP BY transaction_type ORDER BY transaction_type NULLS LAST"""

    fdpv = ("WITH" + STAGED_PRICES_CTE + "," + STAGED_TRADES_CTE + positions.RUNNING_BOOK_CTE
            + positions.MARK_TO_CLOSE_CTE + """,
fdpv AS (
    SELECT user_id, value_date,
           CAST(round(sum(position_value), 2) AS DECIMAL(38,2)) AS total_portfolio_value,
           CAST(count(DISTINCT ticker) AS BIGINT) AS stocks_held
    FROM marked WHERE cumulative_shares > 0 GROUP BY user_id, value_date
)""")
    snapshot = fdpv + "\nSELECT * FROM fdpv WHERE value_date = (SELECT max(value_date) FROM fdpv)"
    top = fdpv + """,
snap AS (SELECT * FROM fdpv WHERE value_date = (SELECT max(value_date) FROM fdpv))
SELECT user_id, value_date, total_portfolio_value, stocks_held,
       CAST(rank() OVER (ORDER BY total_portfolio_value DESC) AS INTEGER) AS rank
FROM snap ORDER BY total_portfolio_value DESC, user_id LIMIT 5"""

    counts = ("WITH" + STAGED_PRICES_CTE + "," + STAGED_TRADES_CTE + positions.RUNNING_BOOK_CTE
              + positions.MARK_TO_CLOSE_CTE + """
SELECT * FROM (
    SELECT 'stg_stock_prices' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM stg_prices
    UNION ALL SELECT 'stg_portfolio_transactions', CAST(count(*) AS BIGINT) FROM stg_trades
    UNION ALL SELECT 'dim_users', CAST(count(DISTINCT user_id) AS BIGINT) FROM stg_trades
    UNION ALL SELECT 'dim_stocks', CAST(count(DISTINCT ticker) AS BIGINT) FROM stg_prices
    UNION ALL SELECT 'fct_daily_portfolio_value', CAST(count(*) AS BIGINT)
              FROM (SELECT DISTINCT user_id, value_date FROM marked WHERE cumulative_shares > 0)
) ORDER BY table_name""")

    distinct = "WITH" + STAGED_PRICES_CTE + "\nSELECT DISTINCT ticker FROM stg_prices"
    dup_bars = "WITH" + STAGED_PRICES_CTE + """
SELECT price_date, ticker, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT close_price) AS BIGINT) AS distinct_closes
FROM stg_prices GROUP BY price_date, ticker HAVING count(*) >= 2"""
    dup_trades = "WITH" + STAGED_TRADES_CTE + """,
copies AS (SELECT *, count(*) AS n FROM stg_trades GROUP BY ALL)
SELECT transaction_date, user_id, ticker, transaction_type, CAST(sum(n) AS BIGINT) AS row_count,
       CAST(sum(CASE WHEN n >= 2 THEN n ELSE 0 END) AS BIGINT) AS identical_rows
FROM copies GROUP BY transaction_date, user_id, ticker, transaction_type HAVING sum(n) >= 2"""
    return dict(price_anomalies=anomalies, data_freshness=freshness, missing_tickers=missing,
                daily_completeness=completeness, transaction_summary=summary,
                latest_snapshot=snapshot, top_users=top, row_counts=counts,
                distinct_tickers=distinct, duplicate_bar_keys=dup_bars, duplicate_trade_keys=dup_trades)


_REFERENCE = _sql()
PRICE_ANOMALIES_SQL = _REFERENCE["price_anomalies"]
DATA_FRESHNESS_SQL = _REFERENCE["data_freshness"]
MISSING_TICKERS_SQL = _REFERENCE["missing_tickers"]
DAILY_COMPLETENESS_SQL = _REFERENCE["daily_completeness"]
TRANSACTION_SUMMARY_SQL = _REFERENCE["transaction_summary"]
LATEST_SNAPSHOT_SQL = _REFERENCE["latest_snapshot"]
TOP_USERS_SQL = _REFERENCE["top_users"]
ROW_COUNTS_SQL = _REFERENCE["row_counts"]
DISTINCT_TICKERS_SQL = _REFERENCE["distinct_tickers"]
DUPLICATE_BAR_KEYS_SQL = _REFERENCE["duplicate_bar_keys"]
DUPLICATE_TRADE_KEYS_SQL = _REFERENCE["duplicate_trade_keys"]


def _model_counts_sql() -> str:
    from tickerlake.operators import positions
    from tickerlake.operators.staging import STAGED_PRICES_CTE, STAGED_TRADES_CTE

    return ("WITH" + STAGED_PRICES_CTE + "," + STAGED_TRADES_CTE + positions.END_OF_DAY_CTE
            + positions.MARK_TO_CLOSE_CTE + """
SELECT 'stg_stock_prices' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM stg_prices
UNION ALL SELECT 'stg_portfolio_transactions', CAST(count(*) AS BIGINT) FROM stg_trades
UNION ALL SELECT 'dim_users', CAST(count(DISTINCT user_id) AS BIGINT) FROM stg_trades
UNION ALL SELECT 'dim_stocks', CAST(count(DISTINCT ticker) AS BIGINT) FROM stg_prices
UNION ALL SELECT 'fct_daily_portfolio_value', CAST(count(*) AS BIGINT)
          FROM (SELECT DISTINCT user_id, value_date FROM marked WHERE cumulative_shares > 0)
UNION ALL SELECT 'fct_user_pnl', CAST(count(*) AS BIGINT)
          FROM eod e JOIN stg_prices p ON e.ticker = p.ticker AND e.transaction_date = p.price_date
          WHERE e.cumulative_shares >= 0""")


# Row counts of the six rebuilt models.
MODEL_COUNTS_SQL = _model_counts_sql()
