"""A portfolio that follows both message feeds.

One streaming query reads the staged trades and the staged bars. Its state
holds a share count for each user and ticker and the latest bar of each ticker,
so neither the order of messages nor late ones change the outcome. Holdings and
closes are stored side by side and joined when read: a new bar is then one
changed row, however many users hold the ticker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickerlake import schemas
from tickerlake.streaming.changes import ChangeTable

# A row with a user is a holding, one without is the ticker's latest bar.
STORED = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("shares_held", T.LongType()),
    T.StructField("price_date", T.DateType()),
    T.StructField("close_price", schemas.PRICE_DECIMAL),
])


def portfolio_table(spark: SparkSession, path: str, merge_every: int = 50) -> ChangeTable:
    return ChangeTable(spark, path, ["ticker", "user_id"], STORED, merge_every)


def start_portfolio(spark: SparkSession, trades_path: str, prices_path: str, table: ChangeTable, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Keep the holdings and latest closes in ``table`` up to date with both staged stream tables.

    Exactly 'BUY' adds shares and exactly 'SELL' takes them away. Of several
    bars on a ticker's latest day the highest close counts.
    """
    side, shares = F.col("transaction_type"), F.col("shares_traded")
    trades = spark.readStream.schema(schemas.STAGED_TRADES).parquet(trades_path).select(
        "ticker", "user_id", F.when(side == "BUY", shares).when(side == "SELL", -shares).otherwise(0).alias("shares"))
    bars = spark.readStream.schema(schemas.STAGED_PRICES).parquet(prices_path).select(
        "ticker", F.struct("price_date", "close_price").alias("bar"))
    state = trades.unionByName(bars, allowMissingColumns=True).groupBy("ticker", "user_id").agg(
        F.sum("shares").alias("shares_held"), F.max("bar").alias("bar"))
    changed = state.select("ticker", "user_id", "shares_held", "bar.*")
    writer = changed.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(table.add)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")).start()


def read_portfolio(table: ChangeTable) -> DataFrame:
    """Every holding that is not 0, with its value at the ticker's latest close (NULL before the first bar)."""
    rows = table.read()
    closes = rows.where("user_id IS NULL").select("ticker", "price_date", "close_price")
    held = rows.where("user_id IS NOT NULL AND shares_held <> 0").select("user_id", "ticker", "shares_held")
    return held.join(closes, "ticker", "left").select(
        "user_id", "ticker", "shares_held", "price_date", "close_price",
        (F.col("shares_held") * F.col("close_price")).cast("decimal(38,2)").alias("position_value"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over all decoded messages at once.

def _live_portfolio_sql() -> str:
    from tickerlake.streaming.ingest import STREAM_STAGED_PRICES_SQL, STREAM_STAGED_TRADES_SQL

    return f"""
WITH trades AS ({STREAM_STAGED_TRADES_SQL}), bars AS ({STREAM_STAGED_PRICES_SQL}),
held AS (
    SELECT user_id, ticker, CAST(sum(CASE transaction_type WHEN 'BUY' THEN shares_traded
                                          WHEN 'SELL' THEN -shares_traded ELSE 0 END) AS BIGINT) AS shares_held
    FROM trades GROUP BY ALL HAVING shares_held <> 0
),
closes AS (
    SELECT ticker, price_date, max(close_price) AS close_price FROM bars
    WHERE (ticker, price_date) IN (SELECT (ticker, max(price_date)) FROM bars GROUP BY ticker) GROUP BY ALL
)
SELECT user_id, ticker, shares_held, price_date, close_price,
       CAST(shares_held * close_price AS DECIMAL(38,2)) AS position_value
FROM held LEFT JOIN closes USING (ticker)"""


LIVE_PORTFOLIO_SQL = _live_portfolio_sql()
