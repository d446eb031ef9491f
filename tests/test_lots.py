"""First-in-first-out profit against reference SQL and a plain loop over lots."""

import os
from collections import Counter, defaultdict, deque
from decimal import Decimal
from fractions import Fraction

import pytest
from oracle import assert_same

from tickerlake.operators import lots, marts
from tickerlake.plans import jobs


def _folder(sf):
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def _money(x):
    cents = abs(x) * 100
    whole = int(cents + Fraction(1, 2))
    return (-whole if x < 0 else whole) / 100


def _loop(trades):
    """Per user, ticker and day: what all shares closed so far cost, matching sales with buys one lot at a time."""
    side = {"BUY": 0, "SELL": 1}
    by_key = defaultdict(list)
    for t in trades:
        by_key[t.user_id, t.ticker].append(t)
    closed = {}
    for key, own in by_key.items():
        own.sort(key=lambda t: (t.transaction_date, side.get(t.transaction_type, 2), t.transaction_type or "~", t.shares_traded,
                                t.trade_value is not None, t.trade_value or 0, t.price_per_share))
        queue, owed, cost = deque(), 0, Fraction(0)
        for t in own:
            if t.transaction_type == "BUY":
                queue.append([t.shares_traded, Fraction(t.trade_value or 0) / t.shares_traded])
            elif t.transaction_type == "SELL":
                owed += t.shares_traded
            while owed and queue:
                n = min(owed, queue[0][0])
                cost, owed = cost + n * queue[0][1], owed - n
                queue[0][0] -= n
                if not queue[0][0]:
                    queue.popleft()
            closed[(*key, t.transaction_date)] = cost
    return closed


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
def test_fifo_matches_reference_sql(spark, sf):
    assert assert_same(jobs.realized_pnl_fifo(spark, _folder(sf)), lots.REALIZED_PNL_FIFO_SQL, _folder(sf)) > 0


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_fifo_matches_a_plain_loop_and_adds_up(spark, sf):
    trades, prices = jobs.staged_trades(spark, _folder(sf)), jobs.staged_prices(spark, _folder(sf))
    closed = _loop(trades.collect())
    want = Counter()
    for r in marts.fct_user_pnl(trades, prices).collect():
        cost = closed[r.user_id, r.ticker, r.value_date]
        want[r.user_id, r.ticker, r.value_date, r.close_price, _money(Fraction(r.total_sell_proceeds) - cost),
             _money(r.shares_held * Fraction(r.close_price) - Fraction(r.total_cost_basis) + cost)] += 1
    rows = lots.realized_pnl_fifo(trades, prices).collect()
    assert Counter((r.user_id, r.ticker, r.value_date, r.close_price, float(r.fifo_realized_pnl), float(r.fifo_unrealized_pnl))
                   for r in rows) == want
    assert all(abs(r.fifo_realized_pnl + r.fifo_unrealized_pnl - r.total_pnl) <= Decimal("0.01")
               for r in rows)
