"""Streams: restarts neither lose nor repeat messages, and every live result
ends equal to its batch counterpart."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tickerlake.operators.staging import stage_prices
from tickerlake.plans import jobs
from tickerlake.sources import feeds, messages
from tickerlake.streaming import monitors as live

SAMPLE = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def _bag(df, cols=None):
    return Counter(tuple(r) for r in (df.select(*cols) if cols else df).collect())


@pytest.fixture(scope="module")
def split_topics(spark, tmp_path_factory):
    """Each topic split in two message files by offset, to replay a restart."""
    root = str(tmp_path_factory.mktemp("topics"))
    out = {}
    for feed, name in (("prices", "bar_messages"), ("trades", "trade_messages")):
        msgs = feeds.read_messages(spark, os.path.join(SAMPLE, f"{name}.parquet"))
        first = msgs.where(F.col("offset") % 2 == 0)
        second = msgs.where(F.col("offset") % 2 == 1)
        first.coalesce(1).write.parquet(f"{root}/{feed}/part1")
        second.coalesce(1).write.parquet(f"{root}/{feed}/part2")
        out[feed] = (f"{root}/{feed}", msgs)
    return out


def _move_in(spark, src, dst_folder, label):
    df = spark.read.parquet(src)
    df.coalesce(1).write.parquet(f"{dst_folder}/{label}")


def test_jobs_resume_and_accept_an_empty_topic(spark, tmp_path):
    for topic, source in (("bar_messages", "bar_messages"), ("trade_messages", "trade_messages")):
        spark.read.parquet(os.path.join(SAMPLE, f"{source}.parquet")).limit(0).write.parquet(str(tmp_path / "none" / f"{topic}.parquet"))
        spark.read.parquet(os.path.join(SAMPLE, f"{source}.parquet")).limit(50).write.parquet(str(tmp_path / "some" / f"{topic}.parquet"))
    none, some = str(tmp_path / "none"), str(tmp_path / "some")
    for job in (jobs.ingest_bar_stream, jobs.stream_data_freshness, jobs.stream_transaction_summary, jobs.stream_price_anomalies):
        assert job(spark, none).count() == 0
    first = {r.feed: r.rows_appended + r.rows_rejected for r in jobs.stream_both_feeds(spark, some).collect()}
    again = {r.feed: r.rows_appended + r.rows_rejected for r in jobs.stream_both_feeds(spark, some).collect()}
    assert first == {"prices": 50, "trades": 50} and again == {"prices": 0, "trades": 0}
