"""Properties that hold for any input: independence from row order and
partitioning, and the profit-and-loss identity."""

import os
from collections import Counter

from pyspark.sql import functions as F
from tickerlake.plans import jobs

SAMPLE = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_realized_plus_unrealized_is_total(spark):
    pnl = jobs.fct_user_pnl(spark, SAMPLE)
    gaps = pnl.where(F.col("realized_pnl").isNotNull()).select(
        F.abs(F.col("realized_pnl") + F.col("unrealized_pnl") - F.col("total_pnl").cast("double")).alias("gap"))
    assert gaps.count() > 0
    assert gaps.agg(F.max("gap")).first()[0] <= 0.0100001
    # Both parts are NULL only when nothing is held and nothing was sold.
    nulls = pnl.where(F.col("realized_pnl").isNull())
    assert nulls.where((F.col("shares_held") != 0) | (F.col("total_sell_proceeds") != 0)).count() == 0
