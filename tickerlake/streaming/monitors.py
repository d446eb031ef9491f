"""Live monitors over the staged stream tables.

* Freshness and the trade summary are streaming aggregations in complete
  mode: Spark keeps one state row per ticker or trade type in the
  checkpointed state store, and each micro-batch rewrites the small result
  table in full (idempotent, so a replayed batch writes the same table).
* Price anomalies need each ticker's previous close, which a late bar can
  change after the fact. Each ticker's bar history is kept as per-key state
  (``applyInPandasWithState``); a batch re-evaluates only the tickers it
  touched and stores their complete flag sets as changes (see
  :mod:`tickerlake.streaming.changes`).
  The state of one ticker holds each distinct (day, close) once, so it grows
  with the calendar, not with the data volume or with repeated loads.
"""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from tickerlake import schemas
from tickerlake.functions.numeric import exact_mean
from tickerlake.operators.monitors import freshness_status
from tickerlake.streaming.changes import ChangeTable


def _staged_stream(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.readStream.schema(schema).parquet(path)


def _complete(df: DataFrame, out: str, checkpoint: str, finish, available_now: bool) -> StreamingQuery:
    def write(batch: DataFrame, _batch_id: int) -> None:
        finish(batch).write.mode("overwrite").parquet(out)

    writer = (df.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(write))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()


def start_freshness(spark: SparkSession, staged_path: str, out: str, checkpoint: str,
                    as_of=None, max_age: int = 2, available_now: bool = True) -> StreamingQuery:
    """Keep ``(ticker, latest_date, days_since_update, freshness_status)`` up
    to date. The state is the running maximum day per ticker, so a late bar
    for an older day never lowers it."""
    latest = (_staged_stream(spark, staged_path, schemas.STAGED_PRICES)
              .groupBy("ticker").agg(F.max("price_date").alias("latest_date")))
    return _complete(latest, out, checkpoint, lambda b: freshness_status(b, as_of, max_age), available_now)


def start_transaction_summary(spark: SparkSession, staged_path: str, out: str, checkpoint: str,
                              available_now: bool = True) -> StreamingQuery:
    """Keep the per-type trade summary up to date (sums and counts in state,
    rounded averages computed when the table is written)."""
    parts = (_staged_stream(spark, staged_path, schemas.STAGED_TRADES)
             .groupBy("transaction_type").agg(
                 F.count(F.lit(1)).alias("trade_count"),
                 F.sum("trade_value").alias("value_sum"), F.count("trade_value").alias("value_n"),
                 F.sum("shares_traded").alias("shares_sum"), F.count("shares_traded").alias("shares_n")))
    d2 = T.DecimalType(38, 2)

    def finish(b: DataFrame) -> DataFrame:
        return b.select(
            "transaction_type", F.col("trade_count").cast("bigint").alias("trade_count"),
            F.round("value_sum", 2).cast(d2).alias("total_value"),
            exact_mean(F.col("value_sum"), F.col("value_n"), 2, d2).alias("avg_trade_value"),
            exact_mean(F.col("shares_sum"), F.col("shares_n"), 2, d2).alias("avg_shares"))

    return _complete(parts, out, checkpoint, finish, available_now)


# -- price anomalies with per-ticker state ------------------------------------------

ANOMALY_OUT = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("price_date", T.DateType()),
    T.StructField("close_price", T.StringType()),
    T.StructField("prev_close", T.StringType()),
    T.StructField("pct_change", T.StringType()),
])
ANOMALY_STATE = T.StructType([
    T.StructField("days", T.ArrayType(T.IntegerType())),
    T.StructField("closes", T.ArrayType(T.StringType())),
])
EPOCH = dt.date(1970, 1, 1)
CENT = Decimal("0.01")


def _flags(days: list[int], closes: list[str], threshold: Decimal) -> list[tuple]:
    """Flagged moves of one ticker's full bar history, exact decimals."""
    bars = sorted(zip(days, (Decimal(c) for c in closes)))
    out = []
    for (_, prev), (day, close) in zip(bars, bars[1:]):
        pct = ((close - prev) / prev * 100).quantize(CENT, rounding=ROUND_HALF_UP)
        if abs(pct) > threshold:
            out.append((EPOCH + dt.timedelta(days=day), str(close), str(prev), str(pct)))
    return out


def _anomaly_updater(threshold: Decimal):
    def update(key, batches, state):
        # The state keeps each distinct (day, close) once: a repeated bar
        # always moves 0% from its twin, so repeats change no flag.
        seen = set(zip(state.get[0], state.get[1])) if state.exists else set()
        for pdf in batches:
            seen.update(zip(((d - EPOCH).days for d in pdf["price_date"]), (str(c) for c in pdf["close_price"])))
        pairs = sorted(seen, key=lambda p: (p[0], Decimal(p[1])))
        days, closes = [p[0] for p in pairs], [p[1] for p in pairs]
        state.update((days, closes))
        ticker = key[0]
        flags = _flags(days, closes, threshold)
        # One marker row (no day) records that the ticker was re-evaluated even
        # when none of its moves is flagged any more.
        rows = [(ticker, None, None, None, None)] + [(ticker, *f) for f in flags]
        yield pd.DataFrame(rows, columns=[f.name for f in ANOMALY_OUT.fields])

    return update


def start_price_anomalies(spark: SparkSession, staged_path: str, out: str, checkpoint: str,
                          threshold=20, available_now: bool = True) -> StreamingQuery:
    """Keep the close-to-close anomaly flags up to date as bars arrive, late
    ones included. Each batch writes the complete flag set of every ticker it
    touched to the change table at ``out``."""
    bars = _staged_stream(spark, staged_path, schemas.STAGED_PRICES).select(
        "ticker", "price_date", "close_price")
    flagged = bars.groupBy("ticker").applyInPandasWithState(
        _anomaly_updater(Decimal(str(threshold))), ANOMALY_OUT, ANOMALY_STATE, "update",
        GroupStateTimeout.NoTimeout)

    writer = (flagged.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(ChangeTable(spark, out, ["ticker"], ANOMALY_OUT).add))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()


def read_price_anomalies(spark: SparkSession, out: str) -> DataFrame:
    """Current flags of every ticker, ordered by the size of the move."""
    current = ChangeTable(spark, out, ["ticker"], ANOMALY_OUT).read().where("price_date IS NOT NULL")
    pct = F.col("pct_change").cast(T.DecimalType(20, 2))
    return current.select(
        "price_date", "ticker", F.col("close_price").cast(schemas.PRICE_DECIMAL).alias("close_price"),
        F.col("prev_close").cast(schemas.PRICE_DECIMAL).alias("prev_close"), pct.alias("pct_change"),
    ).orderBy(F.abs(pct).desc(), "ticker", "price_date")
