"""Load judgements against exact ranks of earlier values, and a made-up feed whose prices shift."""

import os
from bisect import bisect_left, bisect_right

from pyspark.sql import functions as F

from tickerlake.operators import drift
from tickerlake.plans import jobs


def test_bounds_keep_to_their_ranks(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    values = {}
    for raw, feed in ((jobs.loaded_prices(spark, folder), "prices"), (jobs.loaded_trades(spark, folder), "trades")):
        for r in drift.load_values(raw, feed).collect():
            values.setdefault((r.feed, r.column_name), {}).setdefault(r.load_day, []).append(r.value)
    rows = {(r.feed, r.column_name, r.load_day): r for r in jobs.load_drift(spark, folder).collect()}
    assert len(rows) == sum(map(len, values.values()))
    for (feed, column), loads in values.items():
        before = []
        for i, day in enumerate(sorted(loads)):
            r, own = rows[feed, column, day], [v for v in loads[day] if v is not None]
            assert r.values_checked == len(own)
            if not before:
                assert (r.low_bound, r.high_bound, r.values_outside, r.status) == (None, None, 0, "NEW")
            else:
                n = len(before)
                assert bisect_left(before, r.low_bound) <= 0.015 * n and bisect_right(before, r.low_bound) >= 0.005 * n
                assert n - bisect_right(before, r.high_bound) <= 0.015 * n and n - bisect_left(before, r.high_bound) >= 0.005 * n
                assert r.values_outside == sum(not r.low_bound <= v <= r.high_bound for v in own)
                assert r.status == ("DRIFT" if 5 * r.values_outside > len(own) else "OK")
            before = sorted(before + own)


def test_a_shifted_load_is_flagged(spark):
    rows = spark.range(4000).select(
        F.timestamp_seconds(F.floor(F.col("id") / 1000) * 86400).alias("_loaded_at"), (F.col("id") % 97).alias("volume"),
        (F.col("id") % 89 + F.when(F.col("id") >= 3000, 60).otherwise(0)).alias("close"))
    values = drift.load_values(rows, "prices")
    found = {(r.column_name, r.load_day.day): r.status for r in drift.load_drift(values, drift.load_summaries(values)).collect()}
    assert found == {(c, d): "NEW" if d == 1 else "DRIFT" if (c, d) == ("close", 4) else "OK"
                     for c in ("close", "volume") for d in range(1, 5)}
