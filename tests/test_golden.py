"""Hand-derived results on a seven-bar, ten-trade data set.

The rows are made up for the test. They cover a short seller, a trade with no
bar that day, a same-day buy and sell, a position closed to zero, a zero
open and a zero close.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tickerlake import schemas
from tickerlake.operators import marts, monitors, positions, quality
from tickerlake.operators.staging import stage_prices, stage_trades

BARS = """2024-01-02,AAPL,100.00,105.00,99.00,100.00,1000
2024-01-03,AAPL,100.00,112.00,100.00,110.00,2000
2024-01-04,AAPL,110.00,140.00,108.00,137.50,3000
2024-01-05,AAPL,137.50,138.00,110.00,110.00,4001
2024-01-02,MSFT,200.00,202.00,198.00,200.00,500
2024-01-03,MSFT,0.00,210.00,200.00,210.00,600
2024-01-04,MSFT,210.00,210.00,200.00,0.00,700"""

TRADES = """2024-01-02,u1,AAPL,10,100.00,BUY,1000.00
2024-01-02,u1,MSFT,5,200.00,BUY,1000.00
2024-01-03,u1,AAPL,4,110.00,SELL,440.00
2024-01-04,u1,AAPL,2,137.50,BUY,275.00
2024-01-04,u1,MSFT,1,205.00,BUY,205.00
2024-01-03,u2,AAPL,10,110.00,BUY,1100.00
2024-01-03,u2,AAPL,5,110.00,SELL,550.00
2024-01-05,u2,AAPL,5,110.00,SELL,550.00
2024-01-02,u3,AAPL,3,100.00,SELL,300.00
2024-01-02,u3,MSFT,0,200.00,BUY,0.00"""


def _d(s):
    return dt.date.fromisoformat(s)


@pytest.fixture(scope="module")
def prices(spark):
    rows = []
    for line in BARS.splitlines():
        d, t, o, h, lo, c, v = line.split(",")
        rows.append((dt.datetime.fromisoformat(d), t, Decimal(o), Decimal(h), Decimal(lo), Decimal(c), int(v)))
    return stage_prices(spark.createDataFrame(rows, schemas.RAW_PRICES))


@pytest.fixture(scope="module")
def trades(spark):
    rows = []
    for line in TRADES.splitlines():
        d, u, t, q, p, a, v = line.split(",")
        rows.append((dt.datetime.fromisoformat(d), u, t, int(q), Decimal(p), a, Decimal(v)))
    return stage_trades(spark.createDataFrame(rows, schemas.RAW_TRADES))


def test_staging_drops_unusable_rows(prices, trades):
    assert prices.count() == 6
    assert trades.count() == 9
    msft = prices.where((F.col("ticker") == "MSFT") & (F.col("price_date") == _d("2024-01-03"))).first()
    assert msft.daily_return_pct is None


def test_user_pnl(prices, trades):
    got = sorted(tuple(r) for r in marts.fct_user_pnl(trades, prices).collect())
    want = [
        ("u1", "AAPL", "2024-01-02", 10, "1000", "0", "100", "1000", "0", 0.0, 0.0),
        ("u1", "AAPL", "2024-01-03", 6, "1000", "440", "110", "660", "100", 40.0, 60.0),
        ("u1", "AAPL", "2024-01-04", 8, "1275", "440", "137.5", "1100", "265", 75.71, 189.29),
        ("u1", "MSFT", "2024-01-02", 5, "1000", "0", "200", "1000", "0", 0.0, 0.0),
        ("u2", "AAPL", "2024-01-03", 5, "1100", "550", "110", "550", "0", 0.0, 0.0),
        ("u2", "AAPL", "2024-01-05", 0, "1100", "1100", "110", "0", "0", 0.0, 0.0),
    ]
    norm = [(u, t, str(d), q, *(Decimal(x) for x in (c, s, p, mv, tp)), r, ur)
            for u, t, d, q, c, s, p, mv, tp, r, ur in got]
    expect = [(u, t, d, q, *(Decimal(x) for x in (c, s, p, mv, tp)), r, ur)
              for u, t, d, q, c, s, p, mv, tp, r, ur in want]
    assert [n[:9] for n in norm] == [e[:9] for e in expect]
    for n, e in zip(norm, expect):
        assert n[9] == pytest.approx(e[9]) and n[10] == pytest.approx(e[10])
        assert abs(n[9] + n[10] - float(n[8])) <= 0.0100001


def test_daily_portfolio_value(prices, trades):
    got = sorted((r.user_id, str(r.value_date), r.total_portfolio_value, r.stocks_held)
                 for r in marts.fct_daily_portfolio_value(trades, prices).collect())
    assert got == [("u1", "2024-01-02", Decimal("2000.00"), 2), ("u1", "2024-01-03", Decimal("660.00"), 1),
                   ("u1", "2024-01-04", Decimal("1100.00"), 1), ("u2", "2024-01-03", Decimal("1650.00"), 1)]


def test_dimensions(prices, trades):
    stocks = {r.ticker: r for r in marts.dim_stocks(prices).collect()}
    a = stocks["AAPL"]
    assert (a.trading_days, a.all_time_low, a.all_time_high, a.avg_close_price, a.avg_daily_volume,
            a.avg_daily_return_pct) == (4, Decimal("99"), Decimal("140"), Decimal("114.3750"), Decimal("2500"),
                                        Decimal("3.7500"))
    m = stocks["MSFT"]
    assert (m.last_date, m.trading_days, m.all_time_low, m.avg_close_price, m.avg_daily_volume,
            m.avg_daily_return_pct) == (_d("2024-01-03"), 2, Decimal("198"), Decimal("205"), Decimal("550"),
                                        Decimal("0"))
    users = {r.user_id: tuple(r)[1:] for r in marts.dim_users(trades).collect()}
    assert users["u1"] == (_d("2024-01-02"), _d("2024-01-04"), 5, 4, 1, 2, Decimal("2920.00"))
    assert users["u2"] == (_d("2024-01-03"), _d("2024-01-05"), 3, 1, 2, 1, Decimal("2200.00"))
    assert users["u3"] == (_d("2024-01-02"), _d("2024-01-02"), 1, 0, 1, 1, Decimal("300.00"))


def test_monitors(spark, prices, trades):
    fresh = {r.ticker: (r.days_since_update, r.freshness_status)
             for r in monitors.data_freshness(prices, dt.date(2024, 1, 7)).collect()}
    assert fresh == {"AAPL": (2, monitors.FRESH), "MSFT": (4, monitors.STALE)}
    expected = spark.createDataFrame([(t,) for t in ["AAPL", "GOOGL", "MSFT", "AMZN", "TSLA"]], "ticker string")
    comp = [(str(r.price_date), r.tickers_loaded) for r in monitors.daily_completeness(prices, expected).collect()]
    assert comp == [("2024-01-05", 1), ("2024-01-04", 1), ("2024-01-03", 2), ("2024-01-02", 2)]
    summary = [tuple(r) for r in monitors.transaction_summary(trades).collect()]
    assert summary == [("BUY", 5, Decimal("3580.00"), Decimal("716.00"), Decimal("5.60")),
                       ("SELL", 4, Decimal("1840.00"), Decimal("460.00"), Decimal("4.25"))]
    missing = [tuple(r) for r in monitors.missing_tickers(prices, expected).collect()]
    assert missing == [("AAPL", monitors.PRESENT), ("AMZN", monitors.MISSING), ("GOOGL", monitors.MISSING),
                       ("MSFT", monitors.PRESENT), ("TSLA", monitors.MISSING)]
    jumps = [(r.ticker, str(r.price_date), r.pct_change) for r in monitors.price_anomalies(prices).collect()]
    assert jumps == [("AAPL", "2024-01-04", Decimal("25.00"))]
    top = [tuple(r) for r in monitors.top_users(marts.fct_daily_portfolio_value(trades, prices)).collect()]
    assert top == [("u1", _d("2024-01-04"), Decimal("1100.00"), 1, 1)]


def test_assertions(prices, trades):
    assert quality.assert_high_gte_low(prices).count() == 0
    bad = quality.assert_prices_positive(prices).collect()
    assert [(r.ticker, str(r.price_date)) for r in bad] == [("MSFT", "2024-01-03")]
    assert quality.assert_no_negative_portfolio_value(marts.fct_daily_portfolio_value(trades, prices)).count() == 0


def test_end_of_day_keeps_the_day_total(trades):
    eod = {(r.user_id, r.ticker, str(r.transaction_date)): (r.cumulative_shares, r.trade_count)
           for r in positions.end_of_day_position(trades).collect()}
    assert eod[("u2", "AAPL", "2024-01-03")] == (5, 2)
    assert eod[("u3", "AAPL", "2024-01-02")] == (-3, 1)


def test_a_hot_account_is_spread_over_tasks(spark):
    # Made-up ledger: one account holds half of all trades, all on one day.
    rows = spark.range(20_000).select(
        F.when(F.col("id") % 2 == 0, "hot").otherwise(F.concat(F.lit("u"), F.col("id") % 50)).alias("user_id"),
        F.lit(dt.date(2024, 1, 2)).alias("day"), (F.col("id") % 997).alias("amount"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = positions.numbered_totals(rows, ["user_id"], "day", [F.col("amount")], ["amount"])
        tasks = got.where("user_id = 'hot'").select(F.spark_partition_id().alias("task")).distinct().count()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert tasks > 1
    total = 0
    for r in got.where("user_id = 'hot'").orderBy("amount", "running_amount").collect():
        total += r.amount
        assert r.running_amount == total
