"""Monitors against reference SQL on the sample tables."""

import os

import pytest
from oracle import assert_same

from tickerlake.operators import monitors
from tickerlake.plans import jobs

FOLDERS = ["sf0.001", "odd"]

CASES = [
    ("price_anomalies", monitors.PRICE_ANOMALIES_SQL),
    ("data_freshness", monitors.DATA_FRESHNESS_SQL),
    ("missing_tickers", monitors.MISSING_TICKERS_SQL),
    ("daily_completeness", monitors.DAILY_COMPLETENESS_SQL),
    ("transaction_summary", monitors.TRANSACTION_SUMMARY_SQL),
    ("latest_snapshot", monitors.LATEST_SNAPSHOT_SQL),
    ("top_users", monitors.TOP_USERS_SQL),
    ("row_counts", monitors.ROW_COUNTS_SQL),
    ("distinct_tickers", monitors.DISTINCT_TICKERS_SQL),
    ("duplicate_bar_keys", monitors.DUPLICATE_BAR_KEYS_SQL),
    ("duplicate_trade_keys", monitors.DUPLICATE_TRADE_KEYS_SQL),
]


@pytest.mark.parametrize("sf", FOLDERS)
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_monitor(spark, sf, name, sql):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    n = assert_same(getattr(jobs, name)(spark, folder), sql, folder)
    assert n > 0
