"""Quality suites, profiles, the ingest gate and the whole batch jobs."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tickerlake.operators import quality
from tickerlake.plans import batch, jobs
from tickerlake.plans.warehouse import Warehouse
from tickerlake.sources import feeds

SAMPLE = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
ODD = os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def _price_feed(spark, rows):
    return spark.createDataFrame(rows, "date timestamp_ntz, ticker string, open double, high double, "
                                       "low double, close double, volume bigint, _loaded_at timestamp")


def test_every_price_check_can_fail(spark, tmp_path):
    # Made-up bad bars: one per row-level check.
    t = dt.datetime(2024, 1, 2)
    loaded = dt.datetime(2024, 1, 3, tzinfo=dt.timezone.utc)
    rows = [(None, "AAA", 1.0, 1.0, 1.0, 1.0, 1, loaded), (t, None, 1.0, 1.0, 1.0, 1.0, 1, loaded),
            (t, "AAA", 1.0, 1.0, 1.0, float("nan"), 1, loaded), (t, "AAA", 1.0, 1.0, 1.0, 1.0, None, loaded),
            (t, "ZZZ", 1.0, 1.0, 1.0, 1.0, 1, loaded), (t, "AAA", 0.0, 200000.0, -1.0, 0.001, -5, loaded)]
    path = str(tmp_path / "bars.parquet")
    _price_feed(spark, rows).write.parquet(path)
    expected = spark.createDataFrame([("AAA",)], "ticker string")
    res = {(r.check, r.column): (r.unexpected_count, r.success)
           for r in quality.validate_feed(spark, path, "prices", quality.price_checks((1, 5)), expected).collect()}
    assert len(res) == 18
    assert res[("row_count", None)] == (None, False)
    assert res[("column_exists", "open")] == (None, True)
    for c in ["date", "ticker", "close", "volume"]:
        assert res[("not_null", c)] == (1, False)
    assert res[("in_set", "ticker")] == (1, False)
    for c in ["close", "open", "high", "low"]:
        assert res[("between", c)] == (1, False)
    assert res[("between", "volume")] == (1, False)


def test_every_trade_check_can_fail(spark, tmp_path):
    # Made-up bad trades: one per row-level check.
    t, loaded = dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 3, tzinfo=dt.timezone.utc)
    good = {"date": t, "user_id": "u", "ticker": "AAA", "shares": 1.0, "price": 1.0, "action": "BUY", "value": 1.0}
    bad = [("date", None), ("user_id", None), ("ticker", None), ("action", None), ("action", "HOLD"), ("ticker", "ZZZ"),
           ("shares", 0.5), ("price", 0.0), ("value", 0.0)]
    feed = spark.createDataFrame(
        [tuple((good | {column: value}).values()) + (loaded,) for column, value in bad],
        "date timestamp_ntz, user_id string, ticker string, shares double, price double, action string, value double, "
        "_loaded_at timestamp")
    expected = spark.createDataFrame([("AAA",)], "ticker string")

    def failing(df, name):
        path = str(tmp_path / name)
        df.write.parquet(path)
        found = quality.validate_feed(spark, path, "trades", quality.trade_checks((1, 5)), expected).collect()
        assert len(found) == 17
        return {(r.check, r.column): r.unexpected_count for r in found if not r.success}

    failed = failing(feed, "rows")
    assert failed.pop(("row_count", None)) is None
    assert failed == {(check, column): 1 for check, column in [
        ("not_null", "date"), ("not_null", "user_id"), ("not_null", "ticker"), ("not_null", "action"),
        ("in_set", "action"), ("in_set", "ticker"), ("between", "shares"), ("between", "price"), ("between", "value")]}
    for column in good:
        assert ("column_exists", column) in failing(feed.drop(column), f"without_{column}")


def test_missing_input_fails_its_suite(spark, tmp_path):
    results = quality.validate_inputs(spark, str(tmp_path / "nope.parquet"),
                                      os.path.join(SAMPLE, "trade_ledger.parquet"),
                                      jobs.watchlist(spark, SAMPLE), trade_bounds=(1, 10**9))
    summary = {r.suite: (r.passed, r.total, r.status) for r in quality.validation_summary(results).collect()}
    assert summary["prices"] == (0, 18, "FAILED")
    assert summary["overall"][1:] == (35, "FAILED")
    with pytest.raises(quality.ValidationFailed):
        quality.enforce(quality.validation_summary(results))


def test_report_is_saved_with_every_check(spark, tmp_path):
    results = jobs.validate_inputs(spark, SAMPLE)
    path = quality.save_report(results, str(tmp_path / "reports"), dt.datetime(2024, 1, 2, 3, 4, 5))
    assert path.endswith("validation_20240102T030405Z")
    assert spark.read.json(path).count() == 35


@pytest.mark.parametrize("folder", [SAMPLE, ODD])
def test_model_tests_are_39(spark, folder):
    out = jobs.test_models(spark, folder)
    rows = out.collect()
    assert len(rows) == 39
    counts = Counter(r.test for r in rows)
    assert counts["not_null"] == 31 and counts["accepted_values"] == 3 and counts["unique"] == 2
    assert all(r.success == (r.failures == 0) for r in rows)


def test_ingest_gate_counts_missing_and_impossible(spark):
    prices = feeds.read_price_feed(spark, os.path.join(ODD, "price_bars.parquet"))
    trades = feeds.read_trade_feed(spark, os.path.join(ODD, "trade_ledger.parquet"))
    got = {r.feed: (r.null_cells, r.bad_rows, r.passed) for r in quality.ingest_gate(prices, trades).collect()}
    cols = ["date", "ticker", "open", "high", "low", "close", "volume"]
    nulls = sum(prices.where(F.col(c).isNull() | (F.isnan(c) if c in ("open", "high", "low", "close") else F.lit(False)))
                .count() for c in cols)
    assert got["prices"][0] == nulls
    bad = prices.where(F.col("close").isNull() | F.isnan("close") | (F.col("close") <= 0)).count()
    assert got["prices"][1] == bad
    assert got["prices"][2] is (nulls == 0 and bad == 0)


@pytest.mark.parametrize("folder", [SAMPLE, ODD, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")])
def test_profiles(spark, folder):
    prof = jobs.profile_prices(spark, folder).collect()[0]
    feed = feeds.read_price_feed(spark, os.path.join(folder, "price_bars.parquet"))
    cols = ["date", "ticker", "open", "high", "low", "close", "volume"]
    assert prof.row_count == feed.count()
    assert prof.duplicate_rows == feed.count() - feed.select(*cols).distinct().count()
    assert prof.tickers == sorted(prof.tickers) and sum(prof.rows_per_ticker.values()) == \
        feed.where(F.col("ticker").isNotNull()).count()
    exact = jobs.profile_transactions(spark, folder).collect()[0]
    approx = jobs.approx_profile_transactions(spark, folder).collect()[0]
    assert exact.row_count == approx.row_count and exact.null_cells == approx.null_cells
    for c in ("unique_users", "unique_tickers"):
        assert abs(getattr(approx, c) - getattr(exact, c)) <= 0.05 * getattr(exact, c)


@pytest.mark.parametrize("folder", [SAMPLE, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), ODD])
def test_estimated_distinct_tickers_per_user(spark, folder):
    exact = {r.user_id: r.unique_stocks_traded for r in jobs.dim_users(spark, folder).collect()}
    approx = {r.user_id: r.unique_stocks_traded for r in jobs.approx_dim_users(spark, folder).collect()}
    assert exact.keys() == approx.keys()
    for u, n in exact.items():
        assert approx[u] == n if n < 20 else abs(approx[u] - n) <= 0.05 * n


def test_build_marts_reruns_give_the_same_counts(spark):
    first = {r.table_name: r.row_count for r in jobs.build_marts(spark, SAMPLE).collect()}
    second = {r.table_name: r.row_count for r in jobs.build_marts(spark, SAMPLE).collect()}
    assert first == second and len(first) == 6
    assert first["stg_stock_prices"] == jobs.staged_prices(spark, SAMPLE).count()
    assert spark.table("fct_user_pnl").count() == first["fct_user_pnl"]


def test_daily_batch_run_reaches_every_step(spark, tmp_path):
    # Wide row bounds and a watchlist holding every staged ticker let validation pass.
    wh = Warehouse(spark, str(tmp_path / "wh"))
    prices = os.path.join(SAMPLE, "price_bars.parquet")
    trades = os.path.join(SAMPLE, "trade_ledger.parquet")
    every_ticker = feeds.read_price_feed(spark, prices).select("ticker").union(
        feeds.read_trade_feed(spark, trades).select("ticker")).distinct()
    status = batch.daily_batch_run(spark, wh, prices, trades, every_ticker,
                                   price_bounds=(1, 10**9), trade_bounds=(1, 10**9))
    got = [(r.seq, r.step, r.status) for r in status.collect()]
    assert [s for _, s, _ in got] == batch.STEPS
    assert got[0][2] == "FAILED"  # the feeds hold NULLs, so the not-null checks fail
    assert all(st == "SKIPPED" for _, _, st in got[1:])
    assert not os.path.exists(str(tmp_path / "wh" / "raw"))


def test_daily_batch_run_on_clean_feeds(spark, tmp_path):
    # Clean copies of the sample feeds (rows without missing or impossible values).
    src = tmp_path / "clean"
    prices = feeds.read_price_feed(spark, os.path.join(SAMPLE, "price_bars.parquet")).dropna()
    prices = prices.where(~F.isnan("open") & ~F.isnan("high") & ~F.isnan("low") & (F.col("low") > 0)
                          & (F.col("open") > 0) & (F.col("close") > 0) & (F.col("high") >= F.col("low")))
    trades = feeds.read_trade_feed(spark, os.path.join(SAMPLE, "trade_ledger.parquet")).dropna()
    trades = trades.where(F.col("action").isin("BUY", "SELL") & (F.col("shares") >= 1) & (F.col("price") >= 0.01)
                          & (F.col("value") >= 0.01))
    prices.write.parquet(str(src / "price_bars.parquet"))
    trades.write.parquet(str(src / "trade_ledger.parquet"))
    every_ticker = prices.select("ticker").union(trades.select("ticker")).distinct()
    wh = Warehouse(spark, str(tmp_path / "wh"))
    run = [r.status for r in batch.daily_batch_run(
        spark, wh, str(src / "price_bars.parquet"), str(src / "trade_ledger.parquet"), every_ticker,
        price_bounds=(1, 10**9), trade_bounds=(1, 10**9)).collect()]
    assert run == ["PASSED"] * 7
    again = [r.status for r in batch.daily_batch_run(
        spark, wh, str(src / "price_bars.parquet"), str(src / "trade_ledger.parquet"), every_ticker,
        price_bounds=(1, 10**9), trade_bounds=(1, 10**9)).collect()]
    assert again == run
    staged = spark.read.parquet(wh.path("staging", "stg_stock_prices"))
    assert staged.count() == prices.count()


def test_gated_load_refuses_a_dirty_feed(spark, tmp_path):
    table, rejects = str(tmp_path / "raw"), str(tmp_path / "rejects")
    with pytest.raises(quality.GateClosed):
        feeds.gated_load(spark, "prices", os.path.join(SAMPLE, "price_bars.parquet"), table, rejects)
    assert not os.path.exists(table)
    clean = feeds.read_price_feed(spark, os.path.join(SAMPLE, "price_bars.parquet")).dropna()
    clean = clean.where(~F.isnan("open") & ~F.isnan("high") & ~F.isnan("low") & (F.col("close") > 0))
    path = str(tmp_path / "clean.parquet")
    clean.write.parquet(path)
    loaded = feeds.gated_load(spark, "prices", path, table, rejects)
    assert loaded.rows_stored == clean.count() - loaded.rejects.count()


def test_expect_unique_lists_repeated_values(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,), (None,)], "k string")
    assert [tuple(r) for r in quality.expect_unique(df, "k").collect()] == [("a", 2)]


def test_second_night_stages_incrementally(spark, tmp_path):
    # Clean copies of the sample feeds, delivered over two nights by load time.
    prices = feeds.read_price_feed(spark, os.path.join(SAMPLE, "price_bars.parquet")).dropna()
    prices = prices.where(~F.isnan("open") & ~F.isnan("high") & ~F.isnan("low") & (F.col("low") > 0)
                          & (F.col("open") > 0) & (F.col("close") > 0) & (F.col("high") >= F.col("low")))
    trades = feeds.read_trade_feed(spark, os.path.join(SAMPLE, "trade_ledger.parquet")).dropna()
    trades = trades.where(F.col("action").isin("BUY", "SELL") & (F.col("shares") >= 1)
                          & (F.col("price") >= 0.01) & (F.col("value") >= 0.01))
    cutoff = F.lit("2024-10-01 00:00:00+00:00").cast("timestamp")
    nights = []
    for n, keep in enumerate([F.col("_loaded_at") < cutoff, F.lit(True)]):
        folder = tmp_path / f"night{n}"
        prices.where(keep).write.parquet(str(folder / "price_bars.parquet"))
        trades.where(keep).write.parquet(str(folder / "trade_ledger.parquet"))
        nights.append(folder)
    every_ticker = prices.select("ticker").union(trades.select("ticker")).distinct()
    wh = Warehouse(spark, str(tmp_path / "wh"))
    for folder in nights:
        status = [r.status for r in batch.daily_batch_run(
            spark, wh, str(folder / "price_bars.parquet"), str(folder / "trade_ledger.parquet"), every_ticker,
            price_bounds=(1, 10**9), trade_bounds=(1, 10**9)).collect()]
        assert status[:6] == ["PASSED"] * 6
    staged = spark.read.parquet(wh.path("staging", "stg_stock_prices")).drop("month")
    first = jobs.stage_prices(feeds.conform_prices(prices.where(F.col("_loaded_at") < cutoff)).rows)
    mark = first.agg(F.max("price_date")).first()[0]
    later = jobs.stage_prices(feeds.conform_prices(prices).rows).where(F.col("price_date") > F.lit(mark))
    expected = first.unionByName(later)
    assert Counter(tuple(r) for r in staged.select(*expected.columns).collect()) == \
        Counter(tuple(r) for r in expected.collect())


def test_missing_feed_fails_the_nightly_run_before_any_write(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    status = batch.daily_batch_run(spark, wh, str(tmp_path / "absent.parquet"),
                                   os.path.join(SAMPLE, "trade_ledger.parquet"), jobs.watchlist(spark, SAMPLE),
                                   price_bounds=(1, 10**9), trade_bounds=(1, 10**9))
    assert [r.status for r in status.collect()] == ["FAILED"] + ["SKIPPED"] * 6
    assert not os.path.exists(str(tmp_path / "wh" / "raw"))
    assert not os.path.exists(str(tmp_path / "wh" / "staging"))
