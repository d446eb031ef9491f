"""Repaired trades, restated portfolio values and portfolio risk."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from oracle import assert_same
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake import schemas
from tickerlake.operators import repair, restatements
from tickerlake.plans import jobs

RAW_TRADES = schemas.with_audit(schemas.RAW_TRADES, "_loaded_at", T.TimestampType())
RAW_PRICES = schemas.with_audit(schemas.RAW_PRICES, "_loaded_at", T.TimestampType())


def folder(sf):
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def loaded(day):
    return dt.datetime(2024, 1, day, 3, tzinfo=dt.timezone.utc)


def trade(day, user, ticker, shares, action, load, price="10.00"):
    return (dt.datetime(2024, 1, day), user, ticker, shares, Decimal(price), action, shares * Decimal(price), loaded(load))


def bar(day, ticker, close, load):
    return (dt.datetime(2024, 1, day), ticker, *[Decimal(close)] * 4, 1, loaded(load))


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", [("clean_trades", repair.CLEAN_TRADES_SQL),
                                      ("value_restatements", restatements.VALUE_RESTATEMENTS_SQL)])
def test_matches_reference_sql(spark, sf, name, sql):
    assert assert_same(getattr(jobs, name)(spark, folder(sf)), sql, folder(sf)) > 0


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_no_loaded_trade_is_lost(spark, sf):
    rows = repair.respelled(jobs.loaded_trades(spark, folder(sf)))
    kept = repair.clean_trades(rows).agg(F.sum("deliveries")).first()[0]
    apart = repair.quarantined(rows)
    assert kept + apart.count() == rows.count()
    assert apart.where("reason = ''").count() == 0


def test_spelling_changes_only_the_count_of_repairs(spark):
    """Made-up trades: one trade in three spellings, one with letters outside A-Z, one unknown action."""
    rows = [trade(2, "user_1", "ABCD", 5, "BUY", 3), trade(2, " User_1", "abcd ", 5, "buy", 3), trade(2, "USER_1", "ABCD", 5, "Buy", 3),
            trade(2, "Äx", "ABCD", 5, "SELL", 3), trade(2, "user_1", " ", 0, "HOLD", 3)]
    own = repair.respelled(spark.createDataFrame(rows, RAW_TRADES))
    assert sorted((r.user_id, r.deliveries, r.repaired) for r in repair.clean_trades(own).collect()) == [("user_1", 3, 2), ("Äx", 1, 0)]
    assert [r.reason for r in repair.quarantined(own).collect()] == [
        "ticker is empty; action is neither BUY nor SELL; shares is not above 0"]


def test_restatements_tell_late_trades_from_late_bars(spark):
    """Made-up feeds: a restated bar on day 2, a trade of day 2 that comes on day 6, and a day 3 that nothing changes but that trade."""
    trades = [trade(2, "u", "ABCD", 10, "BUY", 3), trade(2, "u", "ABCD", 5, "BUY", 6), trade(3, "u", "ABCD", 1, "BUY", 4),
              trade(8, "u", "ABCD", 1, "BUY", 9)]
    bars = [bar(2, "ABCD", "10.00", 3), bar(3, "ABCD", "10.00", 4), bar(8, "ABCD", "10.00", 9), bar(2, "ABCD", "20.00", 9)]
    got = restatements.value_restatements(spark.createDataFrame(trades, RAW_TRADES), spark.createDataFrame(bars, RAW_PRICES))
    rows = {r.value_date.day: tuple(int(v) for v in r[2:]) for r in got.collect()}
    # Day 2: the small trade comes first in trade order, so the two trades hold 5 and 15 shares at both closes.
    assert rows == {2: (100, 600, 1, 1, 200, 300), 3: (110, 160, 1, 1, 0, 50)}


def test_risk_shuffles_only_the_largest_losses(spark):
    plan = jobs.portfolio_risk(spark, folder("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    after = plan[:plan.index("Generate inline(arrays_zip(")].split("Exchange")[-1]
    assert "HashAggregate(keys=[_group" in after and "collect_list(loss" in after
