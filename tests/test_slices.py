"""Ordered work on an entity that is spread over many slices."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from oracle import assert_same
from pyspark.sql import functions as F
from tickerlake.operators import lots, marts, positions, restatements
from tickerlake.plans import jobs


@pytest.fixture
def many_slices(spark):
    """Small tables would otherwise be merged into one slice."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_last_values_pass_from_slice_to_slice(spark, many_slices):
    rows = [(k, i, i if i % 140 == 1 else None) for k in "ab" for i in range(600)]
    filled = positions.carry_last(spark.createDataFrame(rows, "k string, i int, v int").repartition(7), ["k"], ["i"], "v")
    assert {(r.k, r.i): r.v for r in filled.collect()} == {(k, i): (i - 1) // 140 * 140 + 1 if i else None for k, i, _ in rows}


@pytest.mark.parametrize("job,sql", [
    (jobs.running_position, positions.RUNNING_POSITION_SQL),
    (jobs.fct_daily_portfolio_value, marts.DAILY_PORTFOLIO_VALUE_REFERENCE_SQL), (jobs.realized_pnl_fifo, lots.REALIZED_PNL_FIFO_SQL),
    ])
def test_small_and_large_accounts_together(spark, many_slices, monkeypatch, job, sql):
    """Accounts that fit in a task are summed whole, the others in slices."""
    monkeypatch.setattr(positions, "TASK_ROWS", 20)
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    assert assert_same(job(spark, folder), sql, folder) > 0


@pytest.mark.parametrize("job,sql", [
    (jobs.mark_to_close, positions.MARK_TO_CLOSE_SQL), (jobs.fct_daily_portfolio_value, marts.DAILY_PORTFOLIO_VALUE_REFERENCE_SQL),
    (jobs.value_restatements, restatements.VALUE_RESTATEMENTS_SQL)])
def test_many_bars_and_busy_days(spark, monkeypatch, job, sql):
    """Bars too many for a broadcast, and days on which a ticker has more trades than fit in a task."""
    monkeypatch.setattr(positions, "TASK_ROWS", 10)
    monkeypatch.setattr(positions, "FEW_BARS", 10)
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    assert assert_same(job(spark, folder), sql, folder) > 0


def test_what_a_task_sorts_does_not_grow_with_the_table(spark, monkeypatch):
    monkeypatch.setattr(positions, "TASK_ROWS", 500)
    for n in (10_000, 40_000):
        rows = spark.range(n).select((F.col("id") % (n // 20)).alias("k"), "id", F.lit(1).alias("one"))
        summed = positions.running_totals(rows, ["k"], "id", [], ["one"])
        assert summed.agg(F.max("running_one")).first()[0] == 20
        assert max(r["count"] for r in summed.groupBy(F.spark_partition_id()).count().collect()) < 1_000


def test_what_a_task_values_does_not_grow_with_the_table(spark, monkeypatch):
    monkeypatch.setattr(positions, "TASK_ROWS", 500)
    monkeypatch.setattr(positions, "FEW_BARS", 10)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for n in (10_000, 40_000):
            day = F.date_add(F.lit(dt.date(2021, 1, 4)), (F.col("id") % 1_000).cast("int")).alias("transaction_date")
            ticker = F.concat(F.lit("T"), F.col("id") % (n // 10)).alias("ticker")
            trades = spark.range(n).select(ticker, day, F.col("id").cast("string").alias("user_id"), F.lit(2).alias("cumulative_shares"))
            bars = trades.select("ticker", F.col("transaction_date").alias("price_date"),
                                 F.lit(3).cast("decimal(10,2)").alias("close_price")).distinct()
            valued = positions.mark_to_close(trades, bars, trades)
            sizes = [r["count"] for r in valued.groupBy(F.spark_partition_id()).count().collect()]
            assert sum(sizes) == n and max(sizes) < 1_500
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
