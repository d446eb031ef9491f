"""Batch feeds: readers with declared schemas and the raw-table loads.

The two nightly feeds arrive as files of loosely typed rows. A load coerces
each line to the raw table's column types, sends lines that cannot be stored
(a text longer than its column, a number that does not fit) to a reject
output, and replaces the raw table's previous contents, so a rerun adds no
rows.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake import schemas
from tickerlake.functions.numeric import to_decimal, truncate_to_long, truncate_to_second

log = logging.getLogger(__name__)


def read_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a Parquet table binding columns by name against ``schema``.

    Columns the file lacks come back NULL; extra columns are ignored.
    """
    return spark.read.schema(schema).parquet(path)


def read_price_feed(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.PRICE_FEED)


def read_trade_feed(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.TRADE_FEED)


def read_watchlist(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.WATCHLIST)


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.MESSAGES)


def _too_long(c: Column, limit: int) -> Column:
    return c.isNotNull() & (F.length(c) > limit)


def _lost(raw: Column, typed: Column) -> Column:
    """A present, non-NaN input whose typed value came out NULL did not fit."""
    return raw.isNotNull() & ~F.isnan(raw) & typed.isNull()


@dataclass
class Conformed:
    """Rows that fit the raw table, and rows that do not, with a reason."""

    rows: DataFrame
    rejects: DataFrame


def _split(typed: DataFrame, columns: list[str]) -> Conformed:
    rows = typed.where(F.col("_reason").isNull()).select(*columns)
    rejects = typed.where(F.col("_reason").isNotNull()).select(
        *columns, F.col("_reason").alias("reason"))
    return Conformed(rows, rejects)


def conform_prices(feed: DataFrame) -> Conformed:
    """Coerce price feed lines to the raw price table's types.

    date is cut to whole seconds; prices are rounded to 2 places (NaN and NULL
    give NULL); volume and ``_loaded_at`` are kept. A ticker over 10
    characters, or a price that does not fit ``decimal(10,2)``, rejects the line.
    """
    prices = {c: to_decimal(F.col(c), 10, 2) for c in ["open", "high", "low", "close"]}
    reason = F.when(_too_long(F.col("ticker"), 10), F.lit("ticker longer than 10 characters"))
    for c, typed in prices.items():
        reason = reason.when(_lost(F.col(c), typed), F.lit(f"{c} does not fit decimal(10,2)"))
    typed = feed.select(
        truncate_to_second(F.col("date")).alias("date"),
        "ticker",
        *[typed.alias(c) for c, typed in prices.items()],
        "volume",
        "_loaded_at",
        reason.alias("_reason"),
    )
    return _split(typed, schemas.PRICE_COLUMNS + ["_loaded_at"])


def conform_trades(feed: DataFrame) -> Conformed:
    """Coerce trade feed lines to the raw trade table's types.

    shares drop any fraction toward zero; price and value are rounded to 2
    places, and value is never recomputed from shares and price. Texts are
    kept as sent. A user id over 20 characters, a ticker or action over 10,
    or a number that does not fit its column rejects the line.
    """
    shares = truncate_to_long(F.col("shares"))
    price = to_decimal(F.col("price"), 10, 2)
    value = to_decimal(F.col("value"), 15, 2)
    reason = (
        F.when(_too_long(F.col("user_id"), 20), F.lit("user_id longer than 20 characters"))
        .when(_too_long(F.col("ticker"), 10), F.lit("ticker longer than 10 characters"))
        .when(_too_long(F.col("action"), 10), F.lit("action longer than 10 characters"))
        .when(_lost(F.col("shares"), shares), F.lit("shares does not fit bigint"))
        .when(_lost(F.col("price"), price), F.lit("price does not fit decimal(10,2)"))
        .when(_lost(F.col("value"), value), F.lit("value does not fit decimal(15,2)"))
    )
    typed = feed.select(
        truncate_to_second(F.col("date")).alias("date"),
        "user_id",
        "ticker",
        shares.alias("shares"),
        price.alias("price"),
        "action",
        value.alias("value"),
        "_loaded_at",
        reason.alias("_reason"),
    )
    return _split(typed, schemas.TRADE_COLUMNS + ["_loaded_at"])


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the table at ``path`` with ``df`` (a full refresh)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


@dataclass
class LoadResult:
    """Outcome of one full-refresh load."""

    table: DataFrame
    rejects: DataFrame
    rows_offered: int
    rows_stored: int


def full_refresh_load(feed: DataFrame, conform, table: str, reject_path: str,
                      schema) -> LoadResult:
    """Write conformed rows over ``table`` and rejects beside it; count both.

    Rows offered are counted by an observation riding on the pass that writes
    the table, so counting costs no extra scan of the feed. The reject write
    scans the feed once more; rejects are rare and never cached.
    """
    offered = Observation("offered")
    conformed = conform(feed.observe(offered, F.count(F.lit(1)).alias("rows")))
    write_table(conformed.rows, table)
    write_table(conformed.rejects, reject_path)
    spark = feed.sparkSession
    stored = read_table(spark, table, schema)
    result = LoadResult(stored, read_table(spark, reject_path, conformed.rejects.schema),
                        offered.get["rows"], stored.count())
    log.info("%s: %d rows offered, %d stored", table, result.rows_offered, result.rows_stored)
    return result


RAW_PRICE_TABLE = schemas.with_audit(schemas.RAW_PRICES, "_loaded_at", T.TimestampType())
RAW_TRADE_TABLE = schemas.with_audit(schemas.RAW_TRADES, "_loaded_at", T.TimestampType())


def load_prices(spark: SparkSession, feed_path: str, table: str, reject_path: str) -> LoadResult:
    """Full-refresh load of the price feed into the raw price table."""
    return full_refresh_load(read_price_feed(spark, feed_path), conform_prices,
                             table, reject_path, RAW_PRICE_TABLE)


def load_trades(spark: SparkSession, feed_path: str, table: str, reject_path: str) -> LoadResult:
    """Full-refresh load of the trade feed into the raw trade table."""
    return full_refresh_load(read_trade_feed(spark, feed_path), conform_trades,
                             table, reject_path, RAW_TRADE_TABLE)


def reconcile(results: dict[str, LoadResult]) -> DataFrame:
    """One row per raw table: rows offered, rows stored, and whether they match."""
    spark = next(iter(results.values())).table.sparkSession
    rows = [(name, r.rows_offered, r.rows_stored, r.rows_offered == r.rows_stored)
            for name, r in results.items()]
    return spark.createDataFrame(
        rows, "table_name string, rows_offered bigint, rows_stored bigint, matches boolean")


def gated_load(spark: SparkSession, feed: str, feed_path: str, table: str, reject_path: str) -> LoadResult:
    """Load ``feed`` ('prices' or 'trades') only if it passes the ingest gate:
    any missing cell or impossible value stops the load before anything is
    written (raises ``quality.GateClosed``)."""
    from tickerlake.operators import quality

    if feed == "prices":
        raw = read_price_feed(spark, feed_path)
        gate = quality.ingest_gate(raw, raw.limit(0).select(*[F.lit(None).cast(f.dataType).alias(f.name)
                                                               for f in schemas.TRADE_FEED.fields]))
        quality.check_gate(gate, "prices")
        return load_prices(spark, feed_path, table, reject_path)
    raw = read_trade_feed(spark, feed_path)
    gate = quality.ingest_gate(raw.limit(0).select(*[F.lit(None).cast(f.dataType).alias(f.name)
                                                     for f in schemas.PRICE_FEED.fields]), raw)
    quality.check_gate(gate, "trades")
    return load_trades(spark, feed_path, table, reject_path)


# Reference SQL (DuckDB): rows offered by each feed and rows its load stores
# (lines whose texts fit their columns).
LOAD_RECONCILE_SQL = """
WITH counts AS (
    SELECT 'stock_prices' AS table_name, CAST(count(*) AS BIGINT) AS rows_offered,
           CAST(count(*) FILTER (WHERE ticker IS NULL OR length(ticker) <= 10) AS BIGINT) AS rows_stored
    FROM price_bars
    UNION ALL
    SELECT 'portfolio_transactions', CAST(count(*) AS BIGINT),
           CAST(count(*) FILTER (WHERE (user_id IS NULL OR length(user_id) <= 20)
                                   AND (ticker IS NULL OR length(ticker) <= 10)
                                   AND (action IS NULL OR length(action) <= 10)) AS BIGINT)
    FROM trade_ledger
)
SELECT table_name, rows_offered, rows_stored, rows_offered = rows_stored AS matches FROM counts"""
