"""Results do not depend on the session time zone."""

import os
from collections import Counter

import pytest

from tickerlake.plans import jobs

SAMPLE = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.mark.parametrize("name", ["load_price_bars", "stg_portfolio_transactions", "keyed_upsert",
                                  "stage_trades_incremental", "high_water_mark", "decode_bar_messages"])
def test_same_rows_in_another_zone(spark, name):
    def rows():
        df = getattr(jobs, name)(spark, SAMPLE)
        # Instants are compared as epoch seconds, which no zone changes.
        cols = [f"unix_micros({c})" if t == "timestamp" else c for c, t in df.dtypes]
        return Counter(tuple(r) for r in df.selectExpr(*cols).collect())

    zone = spark.conf.get("spark.sql.session.timeZone")
    utc = rows()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert rows() == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
