"""Declarative data-quality checks, the input suites and the model tests.

A check is a small spec that compiles to a violation predicate. A suite
evaluates every row-level check of one table in a **single** aggregation (one
scan, map-side combined), then unpivots the one-row result into one row per
check with ``inline``. Table-level checks (row count bounds, column presence)
use the same aggregate or the table's schema.

NaN counts as missing wherever a check looks for NULLs; NULLs pass set and
range checks; texts compare exactly.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.operators.common import small_side

SUITE_OUTPUT = "suite string, check string, column string, unexpected_count bigint, success boolean"


@dataclass
class Check:
    """One expectation. ``violation`` flags an offending row; table-level
    checks leave it None and set ``kind``."""

    check: str
    column: str | None
    violation: Column | None = None
    kind: str = "rows"
    bounds: tuple = field(default_factory=tuple)
    needs: tuple = field(default_factory=tuple)


def _missing(c: str, df_types: dict) -> Column:
    col = F.col(c)
    if isinstance(df_types.get(c), (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def _present(c: str, df_types: dict) -> Column:
    return ~_missing(c, df_types)


def expect_row_count(min_rows: int, max_rows: int) -> Check:
    """Row count within inclusive bounds (a table-level check)."""
    return Check("row_count", None, kind="row_count", bounds=(min_rows, max_rows))


def expect_columns(columns: list[str]) -> list[Check]:
    """Each named column exists (table-level, read from the schema)."""
    return [Check("column_exists", c, kind="column_exists") for c in columns]


def expect_not_null(column: str) -> Check:
    return Check("not_null", column, kind="not_null", needs=(column,))


def expect_in_set(column: str, values: list[str] | None = None, flag: str | None = None) -> Check:
    """Values in a list (``values``) or marked by a membership column (``flag``,
    added by :func:`with_membership`). NULLs pass."""
    return Check("in_set", column, kind="in_set", bounds=(values, flag), needs=(column,))


def expect_between(column: str, low=None, high=None) -> Check:
    """Values within inclusive bounds; either bound may be open. NULLs pass."""
    return Check("between", column, kind="between", bounds=(low, high), needs=(column,))


def with_membership(df: DataFrame, column: str, expected: DataFrame, flag: str) -> DataFrame:
    """Left-join a small list of expected values and mark matches in ``flag``.

    The list is a checked broadcast side, so the table is not shuffled.
    """
    marks = small_side(expected.select(F.col("ticker").alias(column)).distinct()
                       .withColumn(flag, F.lit(True)))
    return df.join(marks, column, "left")


def _violation(chk: Check, types: dict) -> Column:
    if chk.column is None:
        return chk.violation
    c = F.col(chk.column)
    if chk.kind == "not_null":
        return _missing(chk.column, types)
    if chk.kind == "in_set":
        values, flag = chk.bounds
        outside = F.col(flag).isNull() if flag else ~c.isin(values)
        return _present(chk.column, types) & outside
    if chk.kind == "between":
        low, high = chk.bounds
        bad = F.lit(False)
        if low is not None:
            bad = bad | (c < F.lit(low))
        if high is not None:
            bad = bad | (c > F.lit(high))
        return _present(chk.column, types) & bad
    return chk.violation


def run_suite(df: DataFrame, suite: str, checks: list[Check], columns: list[str] | None = None,
              labels=("suite", "check", "column", "unexpected_count", "success")) -> DataFrame:
    """Evaluate ``checks`` over ``df`` in one aggregation; one row per check.

    ``columns`` are the columns the source really has (defaults to
    ``df.columns``); a check on an absent column fails with a NULL count.
    """
    have = set(df.columns if columns is None else columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    entries = []
    for i, chk in enumerate(checks):
        null_count = F.lit(None).cast("bigint")
        if chk.kind == "row_count":
            low, high = chk.bounds
            result = (null_count, F.col("_rows").between(low, high))
        elif chk.kind == "column_exists":
            result = (null_count, F.lit(chk.column in have))
        elif not all(n in have for n in chk.needs):
            result = (null_count, F.lit(False))
        else:
            aggs.append(F.count_if(_violation(chk, types)).alias(f"_c{i}"))
            result = (F.col(f"_c{i}").cast("bigint"), F.col(f"_c{i}") == 0)
        entries.append(F.struct(
            F.lit(suite).alias(labels[0]), F.lit(chk.check).alias(labels[1]),
            F.lit(chk.column).cast("string").alias(labels[2]),
            result[0].alias(labels[3]), result[1].alias(labels[4])))
    return df.agg(*aggs).select(F.inline(F.array(*entries)))


def failed_suite(spark: SparkSession, suite: str, checks: list[Check]) -> DataFrame:
    """Every check failed, for a source that could not be read at all."""
    rows = [(suite, c.check, c.column, None, False) for c in checks]
    return spark.createDataFrame(rows, SUITE_OUTPUT)


# -- the two input suites -------------------------------------------------------

PRICE_ROW_BOUNDS = (2000, 4000)
TRADE_ROW_BOUNDS = (2000, 5000)
FEED_PRICE_COLUMNS = ["date", "ticker", "open", "high", "low", "close", "volume"]
FEED_TRADE_COLUMNS = ["date", "user_id", "ticker", "action", "shares", "price", "value"]


def price_checks(bounds=PRICE_ROW_BOUNDS) -> list[Check]:
    """The 18 price-feed checks."""
    return ([expect_row_count(*bounds)]
            + expect_columns(FEED_PRICE_COLUMNS)
            + [expect_not_null(c) for c in ["date", "ticker", "close", "volume"]]
            + [expect_in_set("ticker", flag="_expected_ticker")]
            + [expect_between(c, 0.01, 100000) for c in ["close", "open", "high", "low"]]
            + [expect_between("volume", 0)])


def trade_checks(bounds=TRADE_ROW_BOUNDS) -> list[Check]:
    """The 17 trade-feed checks."""
    return ([expect_row_count(*bounds)]
            + expect_columns(FEED_TRADE_COLUMNS)
            + [expect_not_null(c) for c in ["date", "user_id", "ticker", "action"]]
            + [expect_in_set("action", ["BUY", "SELL"]),
               expect_in_set("ticker", flag="_expected_ticker")]
            + [expect_between("shares", 1), expect_between("price", 0.01), expect_between("value", 0.01)])


def validate_feed(spark: SparkSession, path: str, suite: str, checks: list[Check],
                  expected_tickers: DataFrame) -> DataFrame:
    """Run one input suite over the feed at ``path``; a missing feed fails every check."""
    try:
        feed = spark.read.parquet(path)
        columns = feed.columns
    except AnalysisException:
        return failed_suite(spark, suite, checks)
    if "ticker" in columns:
        feed = with_membership(feed, "ticker", expected_tickers, "_expected_ticker")
    return run_suite(feed, suite, checks, columns)


def validate_inputs(spark: SparkSession, price_path: str, trade_path: str, expected_tickers: DataFrame,
                    price_bounds=PRICE_ROW_BOUNDS, trade_bounds=TRADE_ROW_BOUNDS) -> DataFrame:
    """The 18-check price suite and the 17-check trade suite, 35 rows."""
    return (validate_feed(spark, price_path, "prices", price_checks(price_bounds), expected_tickers)
            .unionByName(validate_feed(spark, trade_path, "trades", trade_checks(trade_bounds),
                                       expected_tickers)))


def validation_summary(results: DataFrame) -> DataFrame:
    """Per suite and overall: checks passed, checks run, and 'PASSED' only
    when all passed."""
    def summarize(df: DataFrame) -> DataFrame:
        return df.agg(F.count_if("success").cast("bigint").alias("passed"),
                      F.count(F.lit(1)).cast("bigint").alias("total"))

    per_suite = results.groupBy("suite").agg(
        F.count_if("success").cast("bigint").alias("passed"),
        F.count(F.lit(1)).cast("bigint").alias("total"))
    overall = summarize(results).select(F.lit("overall").alias("suite"), "passed", "total")
    both = per_suite.unionByName(overall)
    return both.select("suite", "passed", "total",
                       F.when(F.col("passed") == F.col("total"), F.lit("PASSED"))
                       .otherwise(F.lit("FAILED")).alias("status"))


def save_report(results: DataFrame, report_dir: str, now: dt.datetime | None = None) -> str:
    """Write every check result as JSON under a timestamped folder; return it."""
    stamp = (now or dt.datetime.now(dt.timezone.utc)).strftime("%Y%m%dT%H%M%SZ")
    path = f"{report_dir.rstrip('/')}/validation_{stamp}"
    results.coalesce(1).write.mode("overwrite").json(path)
    return path


class ValidationFailed(RuntimeError):
    """Raised when the overall validation status is FAILED."""


def enforce(summary: DataFrame) -> None:
    """Fail the job when the overall status is FAILED."""
    status = summary.where(F.col("suite") == "overall").select("status").first()
    if status is None or status[0] != "PASSED":
        raise ValidationFailed("input validation failed")


# -- the 39 model tests --------------------------------------------------------------

def _model_suite(df: DataFrame, model: str, checks: list[Check]) -> DataFrame:
    return run_suite(df, model, checks, labels=("model", "test", "column", "failures", "success"))


def expect_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` that occur more than once, with their
    count; the check passes when this is empty."""
    return (df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def _unique(df: DataFrame, model: str, column: str) -> DataFrame:
    """Values (non-NULL) occurring more than once; grouped, then counted."""
    dup = expect_unique(df, column).agg(F.count(F.lit(1)).cast("bigint").alias("failures"))
    return dup.select(F.lit(model).alias("model"), F.lit("unique").alias("test"),
                      F.lit(column).alias("column"), "failures", (F.col("failures") == 0).alias("success"))


def _assertion(name: str, predicate: Column) -> Check:
    return Check(name, None, violation=predicate, kind="assert")


def _accepted(column: str, values=None, flag=None) -> Check:
    chk = expect_in_set(column, values, flag)
    chk.check = "accepted_values"
    return chk


def _not_null(columns: list[str]) -> list[Check]:
    return [expect_not_null(c) for c in columns]


def test_models(tables: dict[str, DataFrame], expected_tickers: DataFrame) -> DataFrame:
    """The 39 model tests over the staged and mart tables, one row per test.

    Each table is scanned once for all its not-null, accepted-value and
    assertion tests; the two uniqueness tests group their dimension.
    """
    prices = with_membership(tables["stg_stock_prices"], "ticker", expected_tickers, "_expected")
    trades = with_membership(tables["stg_portfolio_transactions"], "ticker", expected_tickers, "_expected")
    price_cols = ["price_date", "ticker", "open_price", "high_price", "low_price", "close_price", "volume"]
    trade_cols = ["transaction_date", "user_id", "ticker", "transaction_type", "shares_traded",
                  "price_per_share", "trade_value"]
    hi, lo = F.col("high_price"), F.col("low_price")
    positive = ((F.col("open_price") <= 0) | (hi <= 0) | (lo <= 0) | (F.col("close_price") <= 0))
    parts = [
        _model_suite(prices, "stg_stock_prices",
                     _not_null(price_cols) + [_accepted("ticker", flag="_expected"),
                                              _assertion("assert_high_gte_low", hi < lo),
                                              _assertion("assert_prices_positive", F.coalesce(positive, F.lit(False)))]),
        _model_suite(trades, "stg_portfolio_transactions",
                     _not_null(trade_cols) + [_accepted("ticker", flag="_expected"),
                                              _accepted("transaction_type", ["BUY", "SELL"])]),
        _model_suite(tables["dim_users"], "dim_users",
                     _not_null(["user_id", "first_trade_date", "last_trade_date", "total_trades",
                                "unique_stocks_traded"])),
        _unique(tables["dim_users"], "dim_users", "user_id"),
        _model_suite(tables["dim_stocks"], "dim_stocks", _not_null(["ticker", "avg_close_price", "trading_days"])),
        _unique(tables["dim_stocks"], "dim_stocks", "ticker"),
        _model_suite(tables["fct_daily_portfolio_value"], "fct_daily_portfolio_value",
                     _not_null(["user_id", "value_date", "total_portfolio_value", "stocks_held"])
                     + [_assertion("assert_no_negative_portfolio_value", F.col("total_portfolio_value") < 0)]),
        _model_suite(tables["fct_user_pnl"], "fct_user_pnl",
                     _not_null(["user_id", "ticker", "value_date", "total_pnl", "shares_held"])),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- assertions as row sets ---------------------------------------------------------

def assert_high_gte_low(prices: DataFrame) -> DataFrame:
    """Staged bars whose high is below their low (NULLs never qualify)."""
    return prices.where(F.col("high_price") < F.col("low_price"))


def assert_prices_positive(prices: DataFrame) -> DataFrame:
    """Staged bars with any of the four prices at or below 0."""
    cond = ((F.col("open_price") <= 0) | (F.col("high_price") <= 0)
            | (F.col("low_price") <= 0) | (F.col("close_price") <= 0))
    return prices.where(F.coalesce(cond, F.lit(False)))


def assert_no_negative_portfolio_value(portfolio_value: DataFrame) -> DataFrame:
    """Daily portfolio values below 0."""
    return portfolio_value.where(F.col("total_portfolio_value") < 0)


# -- ingest gate and profiles --------------------------------------------------------

def _cells_missing(df: DataFrame, columns: list[str]) -> Column:
    types = {f.name: f.dataType for f in df.schema.fields}
    total = F.lit(0)
    for c in columns:
        total = total + F.when(_missing(c, types), 1).otherwise(0)
    return total


def _not_positive(c: str) -> Column:
    col = F.col(c)
    return col.isNull() | F.isnan(col) | (col <= 0)


def ingest_gate(prices: DataFrame, trades: DataFrame) -> DataFrame:
    """Per feed: missing cells, impossible rows, and whether the load may go ahead.

    Prices: a close that is not above 0. Trades: an action other than exactly
    'BUY' or 'SELL', or shares or price not above 0. NULL and NaN count as
    missing and as impossible.
    """
    action = F.col("action")
    bad_trade = (action.isNull() | ~action.isin("BUY", "SELL")
                 | _not_positive("shares") | _not_positive("price"))

    def gate(df, feed, columns, bad):
        return df.agg(
            F.sum(_cells_missing(df, columns)).cast("bigint").alias("null_cells"),
            F.count_if(bad).cast("bigint").alias("bad_rows"),
        ).select(F.lit(feed).alias("feed"), F.coalesce("null_cells", F.lit(0)).alias("null_cells"),
                 "bad_rows", ((F.coalesce("null_cells", F.lit(0)) == 0) & (F.col("bad_rows") == 0)).alias("passed"))

    return (gate(prices, "prices", FEED_PRICE_COLUMNS, _not_positive("close"))
            .unionByName(gate(trades, "trades", FEED_TRADE_COLUMNS, bad_trade)))


class GateClosed(RuntimeError):
    """Raised to stop a load whose feed failed the ingest gate."""


def check_gate(gate: DataFrame, feed: str) -> None:
    """Raise :class:`GateClosed` unless ``feed`` passed the gate."""
    row = gate.where(F.col("feed") == feed).first()
    if row is None or not row["passed"]:
        raise GateClosed(f"feed {feed} has missing or impossible values; nothing was written")


def profile_prices(feed: DataFrame) -> DataFrame:
    """One-row profile of the price feed's seven columns.

    Rows, sorted distinct tickers, date range, NULL or NaN cells, repeated rows
    (rows minus distinct rows, NULL equal to NULL and NaN to NaN) and rows per
    ticker. Distinct rows and per-ticker counts are grouped aggregations; only
    their one-row results meet, as scalar subqueries.
    """
    cols = FEED_PRICE_COLUMNS
    per_ticker = feed.where(F.col("ticker").isNotNull()).groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n"))
    ticker_map = per_ticker.agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("ticker", "n")))).alias("m")).scalar()
    ticker_list = per_ticker.agg(F.array_sort(F.collect_list("ticker")).alias("t")).scalar()
    distinct_rows = feed.select(*cols).distinct().agg(F.count(F.lit(1))).scalar()
    return feed.agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.sum(_cells_missing(feed, cols)).cast("bigint").alias("null_cells"),
    ).select(
        "row_count", ticker_list.alias("tickers"), "first_date", "last_date",
        F.coalesce("null_cells", F.lit(0).cast("bigint")).alias("null_cells"),
        (F.col("row_count") - distinct_rows).cast("bigint").alias("duplicate_rows"),
        ticker_map.alias("rows_per_ticker"))


def profile_transactions(feed: DataFrame, distinct=None) -> DataFrame:
    """One-row profile of the trade feed's seven columns: rows, buys, sells,
    distinct users and tickers, date range and NULL or NaN cells.

    ``distinct`` replaces the exact distinct count (for the estimated profile).
    """
    count_distinct = distinct or (lambda c: F.count_distinct(c))
    action = F.col("action")
    return feed.agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        F.count_if(action == "BUY").cast("bigint").alias("buys"),
        F.count_if(action == "SELL").cast("bigint").alias("sells"),
        count_distinct("user_id").cast("bigint").alias("unique_users"),
        count_distinct("ticker").cast("bigint").alias("unique_tickers"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.coalesce(F.sum(_cells_missing(feed, FEED_TRADE_COLUMNS)), F.lit(0)).cast("bigint").alias("null_cells"),
    )


# Sketch size for estimated distinct counts: 2^14 slots, about 0.8% relative
# error for large counts; small counts are held as exact coupons.
SKETCH_LG_K = 14


def estimated_distinct(column: str) -> Column:
    """Estimated count of distinct non-NULL values (HLL sketch, mergeable)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, SKETCH_LG_K))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the row assertions, the gate and the trade profile.

def _quality_sql():
    from tickerlake.operators import positions
    from tickerlake.operators.staging import STAGED_PRICES_CTE, STAGED_TRADES_CTE

    high_low = "WITH" + STAGED_PRICES_CTE + "\nSELECT * FROM stg_prices WHERE high_price < low_price"
    positive = "WITH" + STAGED_PRICES_CTE + """
SELECT * FROM stg_prices
WHERE coalesce(open_price <= 0 OR high_price <= 0 OR low_price <= 0 OR close_price <= 0, false)"""
    negative = ("WITH" + STAGED_PRICES_CTE + "," + STAGED_TRADES_CTE + positions.RUNNING_BOOK_CTE
                + positions.MARK_TO_CLOSE_CTE + """,
fdpv AS (
    SELECT user_id, value_date, CAST(round(sum(position_value), 2) AS DECIMAL(38,2)) AS total_portfolio_value,
           CAST(count(DISTINCT ticker) AS BIGINT) AS stocks_held
    FROM marked WHERE cumulative_shares > 0 GROUP BY user_id, value_date
)
SELECT * FROM fdpv WHERE total_portfolio_value < 0""")
    # DuckDB folds isnan() on a Parquet column to false from the file's
    # statistics, so NaN is recognised by its text instead.
    def nan(c):
        return f"lower(CAST({c} AS VARCHAR)) LIKE '%nan%'"

    miss = "(CASE WHEN {c} IS NULL{nan} THEN 1 ELSE 0 END)"

    def cells(cols, doubles):
        return " + ".join(miss.format(c=c, nan=f" OR {nan(c)}" if c in doubles else "") for c in cols)

    price_cells = cells(FEED_PRICE_COLUMNS, {"open", "high", "low", "close"})
    trade_cells = cells(FEED_TRADE_COLUMNS, {"shares", "price", "value"})
    nan_close, nan_shares, nan_price = nan("close"), nan("shares"), nan("price")
    gate = f"""
SELECT 'prices' AS feed, CAST(coalesce(sum({price_cells}), 0) AS BIGINT) AS null_cells,
       CAST(count(*) FILTER (WHERE close IS NULL OR {nan_close} OR close <= 0) AS BIGINT) AS bad_rows,
       coalesce(sum({price_cells}), 0) = 0
         AND count(*) FILTER (WHERE close IS NULL OR {nan_close} OR close <= 0) = 0 AS passed
FROM price_bars
UNION ALL
SELECT 'trades', CAST(coalesce(sum({trade_cells}), 0) AS BIGINT),
       CAST(count(*) FILTER (WHERE action IS NULL OR action NOT IN ('BUY', 'SELL')
            OR shares IS NULL OR {nan_shares} OR shares <= 0 OR price IS NULL OR {nan_price} OR price <= 0) AS BIGINT),
       coalesce(sum({trade_cells}), 0) = 0 AND count(*) FILTER (WHERE action IS NULL OR action NOT IN ('BUY', 'SELL')
            OR shares IS NULL OR {nan_shares} OR shares <= 0 OR price IS NULL OR {nan_price} OR price <= 0) = 0
FROM trade_ledger"""
    profile = f"""
SELECT CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE action = 'BUY') AS BIGINT) AS buys,
       CAST(count(*) FILTER (WHERE action = 'SELL') AS BIGINT) AS sells,
       CAST(count(DISTINCT user_id) AS BIGINT) AS unique_users,
       CAST(count(DISTINCT ticker) AS BIGINT) AS unique_tickers,
       min(date) AS first_date, max(date) AS last_date,
       CAST(coalesce(sum({trade_cells}), 0) AS BIGINT) AS null_cells
FROM trade_ledger"""
    return high_low, positive, negative, gate, profile


(HIGH_BELOW_LOW_SQL, NON_POSITIVE_PRICES_SQL, NEGATIVE_PORTFOLIO_VALUE_SQL, INGEST_GATE_SQL,
 TRADE_PROFILE_SQL) = _quality_sql()


def _suite_sql(table: str, suite: str, checks: list[Check], feed_columns: list[str], doubles: set) -> str:
    """Reference SQL (DuckDB) for one input suite over ``table``."""
    def nan(c):
        return f"lower(CAST({c} AS VARCHAR)) LIKE '%nan%'"

    def present(c):
        return f"({c} IS NOT NULL" + (f" AND NOT {nan(c)})" if c in doubles else ")")

    aggs, rows = ["count(*) AS n"], []
    for i, chk in enumerate(checks):
        col = f"'{chk.column}'" if chk.column else "NULL"
        head = f"SELECT '{suite}' AS suite, '{chk.check}' AS \"check\", {col} AS \"column\""
        if chk.kind == "row_count":
            low, high = chk.bounds
            rows.append(f"{head}, CAST(NULL AS BIGINT) AS unexpected_count, n BETWEEN {low} AND {high} AS success FROM agg")
            continue
        if chk.kind == "column_exists":
            rows.append(f"{head}, CAST(NULL AS BIGINT), {str(chk.column in feed_columns).lower()} FROM agg")
            continue
        c = chk.column
        if chk.kind == "not_null":
            cond = f"NOT {present(c)}"
        elif chk.kind == "in_set":
            values, flag = chk.bounds
            inside = (f"{c} IN (SELECT ticker FROM watchlist)" if flag
                      else f"{c} IN ({', '.join(repr(v) for v in values)})")
            cond = f"{present(c)} AND NOT ({inside})"
        else:
            low, high = chk.bounds
            parts = ([f"{c} < {low}"] if low is not None else []) + ([f"{c} > {high}"] if high is not None else [])
            cond = f"{present(c)} AND ({' OR '.join(parts)})"
        aggs.append(f"count(*) FILTER (WHERE {cond}) AS c{i}")
        rows.append(f"{head}, CAST(c{i} AS BIGINT), c{i} = 0 FROM agg")
    return f"(WITH agg AS (SELECT {', '.join(aggs)} FROM {table})\n" + "\nUNION ALL ".join(rows) + ")"


VALIDATE_INPUTS_SQL = (
    _suite_sql("price_bars", "prices", price_checks(), FEED_PRICE_COLUMNS, {"open", "high", "low", "close"})
    + "\nUNION ALL\n"
    + _suite_sql("trade_ledger", "trades", trade_checks(), FEED_TRADE_COLUMNS, {"shares", "price", "value"}))


# Per suite and overall: checks passed, checks run, and the verdict.
VALIDATION_REPORT_SQL = """
WITH results AS (""" + VALIDATE_INPUTS_SQL + """),
per_suite AS (
    SELECT suite, CAST(count(*) FILTER (WHERE success) AS BIGINT) AS passed, CAST(count(*) AS BIGINT) AS total
    FROM results GROUP BY suite
    UNION ALL
    SELECT 'overall', CAST(count(*) FILTER (WHERE success) AS BIGINT), CAST(count(*) AS BIGINT) FROM results
)
SELECT suite, passed, total, CASE WHEN passed = total THEN 'PASSED' ELSE 'FAILED' END AS status FROM per_suite"""


def _price_profile_sql() -> str:
    cols = FEED_PRICE_COLUMNS
    doubles = {"open", "high", "low", "close"}

    def missing(c):
        nan = f" OR lower(CAST({c} AS VARCHAR)) LIKE '%nan%'" if c in doubles else ""
        return f"(CASE WHEN {c} IS NULL{nan} THEN 1 ELSE 0 END)"

    # NaN is spelled out as text so that every NaN counts as one value.
    keyed = ", ".join(f"CAST({c} AS VARCHAR)" for c in cols)
    return f"""
WITH per_ticker AS (SELECT ticker, CAST(count(*) AS BIGINT) AS n FROM price_bars WHERE ticker IS NOT NULL GROUP BY ticker)
SELECT CAST(count(*) AS BIGINT) AS row_count,
       (SELECT list(ticker ORDER BY ticker) FROM per_ticker) AS tickers,
       min(date) AS first_date, max(date) AS last_date,
       CAST(coalesce(sum({' + '.join(missing(c) for c in cols)}), 0) AS BIGINT) AS null_cells,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT {keyed} FROM price_bars)) AS BIGINT) AS duplicate_rows,
       (SELECT map_from_entries(list(struct_pack(k := ticker, v := n))) FROM per_ticker) AS rows_per_ticker
FROM price_bars"""


PRICE_PROFILE_SQL = _price_profile_sql()


def _model_tests_sql() -> str:
    """Reference SQL (DuckDB) for the 39 model tests, each model built by its
    own reference query."""
    from tickerlake.operators import marts
    from tickerlake.operators.staging import STAGED_PRICES_SQL, STAGED_TRADES_SQL

    models = {
        "stg_stock_prices": STAGED_PRICES_SQL,
        "stg_portfolio_transactions": STAGED_TRADES_SQL,
        "dim_users": marts.DIM_USERS_REFERENCE_SQL,
        "dim_stocks": marts.DIM_STOCKS_REFERENCE_SQL,
        "fct_daily_portfolio_value": marts.DAILY_PORTFOLIO_VALUE_REFERENCE_SQL,
        "fct_user_pnl": marts.USER_PNL_REFERENCE_SQL,
    }
    not_null = {
        "stg_stock_prices": ["price_date", "ticker", "open_price", "high_price", "low_price", "close_price", "volume"],
        "stg_portfolio_transactions": ["transaction_date", "user_id", "ticker", "transaction_type", "shares_traded",
                                       "price_per_share", "trade_value"],
        "dim_users": ["user_id", "first_trade_date", "last_trade_date", "total_trades", "unique_stocks_traded"],
        "dim_stocks": ["ticker", "avg_close_price", "trading_days"],
        "fct_daily_portfolio_value": ["user_id", "value_date", "total_portfolio_value", "stocks_held"],
        "fct_user_pnl": ["user_id", "ticker", "value_date", "total_pnl", "shares_held"],
    }
    watch = "(SELECT ticker FROM watchlist)"
    row_tests = {
        "stg_stock_prices": [
            ("accepted_values", "'ticker'", f"ticker IS NOT NULL AND ticker NOT IN {watch}"),
            ("assert_high_gte_low", "NULL", "high_price < low_price"),
            ("assert_prices_positive", "NULL",
             "coalesce(open_price <= 0 OR high_price <= 0 OR low_price <= 0 OR close_price <= 0, false)")],
        "stg_portfolio_transactions": [
            ("accepted_values", "'ticker'", f"ticker IS NOT NULL AND ticker NOT IN {watch}"),
            ("accepted_values", "'transaction_type'",
             "transaction_type IS NOT NULL AND transaction_type NOT IN ('BUY', 'SELL')")],
        "fct_daily_portfolio_value": [("assert_no_negative_portfolio_value", "NULL", "total_portfolio_value < 0")],
    }
    unique = {"dim_users": "user_id", "dim_stocks": "ticker"}
    parts = []
    for model, sql in models.items():
        source = f"({sql}) AS m"
        tests = [("not_null", f"'{c}'", f"{c} IS NULL") for c in not_null[model]] + row_tests.get(model, [])
        for test, column, cond in tests:
            parts.append(f"SELECT '{model}' AS model, '{test}' AS test, CAST({column} AS VARCHAR) AS \"column\", "
                         f"CAST(count(*) FILTER (WHERE {cond}) AS BIGINT) AS failures, "
                         f"count(*) FILTER (WHERE {cond}) = 0 AS success FROM {source}")
        if model in unique:
            c = unique[model]
            parts.append(f"SELECT '{model}', 'unique', '{c}', CAST(count(*) AS BIGINT), count(*) = 0 FROM "
                         f"(SELECT {c} FROM {source} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1)")
    return "\nUNION ALL\n".join(parts)


MODEL_TESTS_SQL = _model_tests_sql()
