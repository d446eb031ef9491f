"""Jobs whose output is not fixed row for row: the dashboard and the
published messages."""

import json
import os
from collections import Counter

from pyspark.sql import functions as F

from tickerlake.plans import jobs
from tickerlake.sources import messages

SAMPLE = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_dashboard_publishes_all_seven_monitors(spark):
    out = jobs.monitoring_dashboard(spark, SAMPLE).collect()
    by_monitor = Counter(r.monitor for r in out)
    assert set(by_monitor) == {"row_counts", "data_freshness", "missing_tickers", "price_anomalies",
                               "top_users", "daily_completeness", "transaction_summary"}
    assert by_monitor["row_counts"] == 5
    assert by_monitor["missing_tickers"] == jobs.watchlist(spark, SAMPLE).count()
    counts = {json.loads(r.result)["table_name"]: json.loads(r.result)["row_count"]
              for r in out if r.monitor == "row_counts"}
    assert counts["stg_stock_prices"] == jobs.staged_prices(spark, SAMPLE).count()


def test_published_messages_decode_to_the_loaded_rows(spark):
    published = jobs.publish_messages(spark, SAMPLE)
    for feed, rows, must in ((messages.PRICES, jobs.loaded_prices(spark, SAMPLE), ["volume"]),
                             (messages.TRADES, jobs.loaded_trades(spark, SAMPLE), ["shares", "price", "value"])):
        texts = published.where(F.col("feed") == feed.name).select(
            F.lit(0).alias("partition"), F.lit(0).cast("bigint").alias("offset"),
            F.current_timestamp().alias("ts"), "value")
        rows = rows.drop("_loaded_at")
        assert texts.count() == rows.count()
        decoded = messages.decode(texts, feed)
        kept = rows
        for c in must:
            kept = kept.where(F.col(c).isNotNull())
        assert Counter(tuple(r) for r in decoded.rows.drop("partition", "offset").collect()) == \
            Counter(tuple(r) for r in kept.collect())
        assert decoded.rejects.count() == rows.count() - kept.count()
