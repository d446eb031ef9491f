"""Profit and loss by first-in-first-out lots.

Every BUY is a lot. The n-th share sold closes the n-th share bought, so what
all closed shares cost follows from their number alone: find the lot that holds
the last of them, and add the matching part of its cost to that of the lots
before it. Lots and look-ups are put in one order by share number, and each
look-up takes the last lot before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake import schemas
from tickerlake.operators import marts, positions
from tickerlake.operators.staging import STAGED_TRADES_CTE

PLACE = ["share_no", "is_lot"]


def buy_lots(trades: DataFrame, fits: bool) -> DataFrame:
    """Each BUY with the number and the cost of all shares that the account bought in the ticker before it."""
    value = F.coalesce("trade_value", F.lit(0).cast(schemas.STAGED_MONEY))
    buys = trades.where(F.col("transaction_type") == "BUY").select(*positions.TRADE_COLUMNS, value.alias("cost"))
    lots = positions.totals_of(buys, positions.POSITION_KEYS, "transaction_date", positions.trade_order(),
                               ["shares_traded", "cost"], fits)
    return lots.select(
        *positions.POSITION_KEYS, F.col("shares_traded").alias("shares"), "cost",
        (F.col("running_shares_traded") - F.col("shares_traded")).cast("bigint").alias("shares_before"),
        (F.col("running_cost") - F.col("cost")).cast(schemas.RUNNING_MONEY).alias("cost_before"))


def with_lot(sales: DataFrame, lots: DataFrame, share_no: str, fits: bool) -> DataFrame:
    """``sales`` with ``lot``, the one that holds the account's share number ``share_no`` (from 1) in the ticker."""
    keys = positions.POSITION_KEYS
    lot = F.struct("shares", "cost", "shares_before", "cost_before")
    # A lot that begins at the wanted number comes after the look-up: the share lies in the lot before.
    wanted = sales.select(*keys, F.col(share_no).alias("share_no"), F.lit(0).alias("is_lot"), F.struct(*sales.columns).alias("sale"))
    offered = lots.select(*keys, F.col("shares_before").alias("share_no"), F.lit(1).alias("is_lot"), lot.alias("lot"))
    found = positions.carry_last(wanted.unionByName(offered, allowMissingColumns=True), keys, PLACE, "lot", fits)
    return found.where("is_lot = 0").select("sale.*", "lot")


def _cents(amount: Column, share_cost: Column, shares: Column) -> Column:
    """``amount - share_cost / shares`` rounded to cents, half away from zero.

    Both amounts have four places. The sum is done in whole numbers, so no digit is lost before the one rounding.
    """
    whole = "decimal(38,0)"
    top = ((amount * 10_000).cast(whole) * shares - (share_cost * 10_000).cast(whole)).cast(whole)
    cents = F.call_function("div", F.abs(top) * 2 + shares * 100, shares * 200)
    return (F.signum(top).cast("int") * cents.cast("decimal(36,0)") * F.lit("0.01").cast("decimal(3,2)")).cast("decimal(38,2)")


def realized_pnl_fifo(trades: DataFrame, prices: DataFrame) -> DataFrame:
    """The rows of the profit and loss mart with realized and unrealized profit by lots, beside its own estimate.

    Realized is what the sales brought minus the cost of the closed shares;
    unrealized is the market value minus the cost of the shares still held.
    Shares sold before they were bought close the next ones.
    """

    def match(own: DataFrame, fits: bool) -> DataFrame:
        ends = positions.end_of_day_position(own, sold=True).where(F.col("cumulative_shares") >= 0)
        return with_lot(ends, buy_lots(own, fits), "shares_sold", fits)

    matched = positions.by_size(trades, positions.POSITION_KEYS, match)
    pnl = marts.user_pnl_from(matched, prices, carry=("shares_sold", "lot"))
    shares = F.coalesce("lot.shares", F.lit(1))
    full = F.coalesce("lot.cost_before", F.lit(0).cast(schemas.RUNNING_MONEY))
    part = F.coalesce((F.col("shares_sold") - F.col("lot.shares_before")) * F.col("lot.cost"), F.lit(0).cast(schemas.RUNNING_MONEY))
    market = F.col("shares_held") * F.col("close_price")
    return pnl.select(
        "user_id", "ticker", "value_date", "shares_held", "close_price", "total_pnl",
        _cents(F.col("total_sell_proceeds") - full, part, shares).alias("fifo_realized_pnl"),
        _cents(market - F.col("total_cost_basis") + full, -part, shares).alias("fifo_unrealized_pnl"),
        F.col("realized_pnl").alias("estimated_realized_pnl"), F.col("unrealized_pnl").alias("estimated_unrealized_pnl"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): one plain window per account, and whole numbers of
# a hundredth of a cent.

REALIZED_PNL_FIFO_SQL = "WITH" + STAGED_TRADES_CTE + """,
lots AS (
    SELECT user_id, ticker, shares_traded AS s, CAST(coalesce(trade_value, 0) * 10000 AS HUGEINT) AS v,
           sum(s) OVER w - s AS before, sum(v) OVER w - v AS paid
    FROM stg_trades WHERE transaction_type = 'BUY'
    WINDOW w AS (PARTITION BY user_id, ticker ORDER BY """ + positions.TRADE_ORDER_SQL + """
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
sold AS (
    SELECT user_id, ticker, value_date, sum(day_sold) OVER (PARTITION BY user_id, ticker ORDER BY value_date) AS n
    FROM (SELECT user_id, ticker, transaction_date AS value_date,
                 sum(CASE WHEN transaction_type = 'SELL' THEN shares_traded ELSE 0 END) AS day_sold
          FROM stg_trades GROUP BY 1, 2, 3)
),
mart AS (""" + marts.USER_PNL_REFERENCE_SQL + """),
matched AS (
    SELECT m.*, coalesce(l.s, 1) AS s,
           coalesce(l.paid * l.s + (n - l.before) * l.v, 0) AS closed,
           CAST(total_sell_proceeds * 10000 AS HUGEINT) * coalesce(l.s, 1) AS brought,
           CAST((shares_held * close_price - total_cost_basis) * 10000 AS HUGEINT) * coalesce(l.s, 1) AS gain
    FROM (SELECT * FROM mart JOIN sold USING (user_id, ticker, value_date)) m
    ASOF LEFT JOIN lots l ON m.user_id = l.user_id AND m.ticker = l.ticker AND m.n > l.before
)
SELECT user_id, ticker, value_date, shares_held, close_price, total_pnl,
       CAST(CAST(sign(brought - closed) * ((2 * abs(brought - closed) + 100 * s) // (200 * s)) AS DECIMAL(36,0)) * 0.01
            AS DECIMAL(38,2)) AS fifo_realized_pnl,
       CAST(CAST(sign(gain + closed) * ((2 * abs(gain + closed) + 100 * s) // (200 * s)) AS DECIMAL(36,0)) * 0.01
            AS DECIMAL(38,2)) AS fifo_unrealized_pnl,
       realized_pnl AS estimated_realized_pnl, unrealized_pnl AS estimated_unrealized_pnl
FROM matched"""
