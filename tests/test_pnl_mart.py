"""The maintained profit and loss mart equals a full rebuild after every run."""

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tickerlake.operators import incremental, marts
from tickerlake.operators.staging import stage_prices, stage_trades
from tickerlake.plans import jobs, pnl_mart

ENDS = [dt.date(2024, 10, 31), dt.date(2024, 12, 30)]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_every_run_equals_a_rebuild(spark, tmp_path, sf):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    prices, trades = jobs.loaded_prices(spark, folder), jobs.loaded_trades(spark, folder)
    got = jobs.pnl_by_runs(spark, folder, ENDS, str(tmp_path / "mart"))
    mart = jobs.PnlMart(spark, str(tmp_path / "mart"))
    before, changed = {}, {}
    for run, end in enumerate([*ENDS, dt.date.max], 1):
        loaded = incremental.utc_day(F.col("_loaded_at")) <= F.lit(end)
        full = marts.fct_user_pnl(stage_trades(trades.where(loaded)), stage_prices(prices.where(loaded)))
        rows = defaultdict(Counter)
        for r in full.collect():
            rows[r.user_id, r.ticker, r.value_date][tuple(r)] += 1
        changed.update({key: run for key in rows if rows[key] != before.get(key)})
        before = rows
        stored = defaultdict(Counter)
        for r in mart.read(run).collect():
            stored[r.user_id, r.ticker, r.value_date][tuple(r)[:-1]] += 1
        assert stored == rows
    assert {(r.user_id, r.ticker, r.value_date): r.changed_in_run for r in got.collect()} == {k: changed[k] for k in before}
    assert len({changed[k] for k in before}) == 3


def test_a_late_sale_takes_rows_away_and_others_stay(spark, tmp_path):
    """Made-up trades: the second run brings an older sale of more shares than were held."""
    def trades(*rows):
        return spark.createDataFrame(
            [(dt.date(2024, 1, d), u, "AAAA", side, n, 1, 10, 0) for d, u, side, n in rows],
            "transaction_date date, user_id string, ticker string, transaction_type string, shares_traded long, "
            "price_per_share int, trade_value int, cash_impact int").select(
                *["transaction_date", "user_id", "ticker", "transaction_type", "shares_traded"],
                *[F.col(c).cast("decimal(19,4)").alias(c) for c in ("price_per_share", "trade_value", "cash_impact")])

    bars = spark.createDataFrame([("AAAA", dt.date(2024, 1, d), 2) for d in (3, 4, 5)], "ticker string, price_date date, close_price int")
    bars = bars.withColumn("close_price", F.col("close_price").cast("decimal(10,2)"))
    mart = jobs.PnlMart(spark, str(tmp_path))
    mart.apply(trades((3, "u1", "BUY", 5), (5, "u1", "BUY", 9), (3, "u2", "BUY", 1)), bars, 1)
    late = trades((2, "u1", "SELL", 6))
    for _ in range(2):  # a run that is applied again changes nothing more
        mart.apply(late, bars.limit(0), 2)
        assert sorted((r.user_id, r.value_date.day, r.shares_held, r.changed_in_run) for r in mart.read(2).collect()) == [
            ("u1", 5, 8, 2), ("u2", 3, 1, 1)]


def test_the_first_run_stores_only_balances_bars_and_mart(spark, tmp_path, monkeypatch):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    monkeypatch.setattr(pnl_mart, "materialize", None)
    trades, prices = jobs.staged_trades(spark, folder), jobs.staged_prices(spark, folder)
    mart = jobs.PnlMart(spark, str(tmp_path))
    mart.apply(trades, prices, 1)
    assert Counter(tuple(r)[:-1] for r in mart.read(1).collect()) == Counter(tuple(r) for r in marts.fct_user_pnl(trades, prices).collect())
