"""The four marts: two dimensions and two facts.

All aggregates are hash aggregations with a map-side partial phase, so a hot
ticker or account is reduced before the shuffle. Means are ``sum / count`` in
decimal, rounded once (see :mod:`tickerlake.functions.numeric`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.functions.numeric import exact_mean, round_double
from tickerlake.operators import positions

M4 = T.DecimalType(19, 4)


def dim_stocks(prices: DataFrame) -> DataFrame:
    """Per ticker text: date range, bar count, extremes, average close, volume
    and intraday return. Repeated bars count; NULLs are skipped."""
    return prices.groupBy("ticker").agg(
        F.min("price_date").alias("first_date"),
        F.max("price_date").alias("last_date"),
        F.count(F.lit(1)).alias("trading_days"),
        F.min("low_price").cast(M4).alias("all_time_low"),
        F.max("high_price").cast(M4).alias("all_time_high"),
        exact_mean(F.sum("close_price"), F.count("close_price"), 4, M4).alias("avg_close_price"),
        exact_mean(F.sum("volume"), F.count("volume"), 0, T.DecimalType(19, 0))
        .alias("avg_daily_volume"),
        exact_mean(F.sum("daily_return_pct"), F.count("daily_return_pct"), 4, M4)
        .alias("avg_daily_return_pct"),
    )


def dim_users(trades: DataFrame, distinct_tickers=None) -> DataFrame:
    """Per user text: first and last trade day, trades by side, distinct
    tickers and gross traded value of both sides.

    ``distinct_tickers`` replaces the exact distinct count, for the estimated
    variant of the dimension.
    """
    t = F.col("transaction_type")
    tickers = F.count_distinct("ticker") if distinct_tickers is None else distinct_tickers
    return trades.groupBy("user_id").agg(
        F.min("transaction_date").alias("first_trade_date"),
        F.max("transaction_date").alias("last_trade_date"),
        F.count(F.lit(1)).alias("total_trades"),
        F.count_if(t == "BUY").alias("total_buys"),
        F.count_if(t == "SELL").alias("total_sells"),
        tickers.cast("bigint").alias("unique_stocks_traded"),
        F.round(F.sum("trade_value"), 2).cast("decimal(38,2)").alias("total_trade_volume"),
    )


def fct_daily_portfolio_value(trades: DataFrame, prices: DataFrame) -> DataFrame:
    """Each user's portfolio value per trade day.

    Only rows of tickers traded that day count, each trade row separately (two
    trades in one ticker on one day add two values); there is no carry-forward
    of untraded holdings. Long positions only, valued at that day's close.
    """
    marked = positions.mark_to_close(positions.running_position(trades), prices, trades)
    held = marked.where(F.col("cumulative_shares") > 0).groupBy("user_id", "ticker", "value_date").agg(
        F.sum("position_value").alias("position_value"))
    return positions.dealt(held, trades, "user_id", "value_date").groupBy("user_id", "value_date").agg(
        F.round(F.sum("position_value"), 2).cast("decimal(38,2)").alias("total_portfolio_value"),
        F.count("ticker").alias("stocks_held"),
    )


def user_pnl_from(eod: DataFrame, prices: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Profit and loss of end-of-day positions valued at the close.

    With q shares, cost basis C, sell proceeds S and close P: market value
    ``q*P`` and total ``q*P - C + S`` are exact decimals. Realized and
    unrealized split the total with D = q + S/P, an estimate of shares ever
    bought (computed in double): realized ``S - C*(1 - q/D)``, unrealized
    ``q*P - C*q/D``; both NULL when D is 0. Flat positions stay. Columns named
    in ``carry`` are passed through after the mart's own.
    """
    held = eod.where(F.col("cumulative_shares") >= 0).withColumnRenamed("transaction_date", "value_date")
    j = held.join(positions.bars_by_day(prices), ["ticker", "value_date"], "inner")
    q, c, s, p = (F.col(n) for n in
                  ["cumulative_shares", "cumulative_cost_basis", "cumulative_sell_proceeds", "close_price"])
    qd, cd, sd, pd = (x.cast("double") for x in (q, c, s, p))
    d = qd + F.try_divide(sd, pd)
    d = F.when(d != 0, d)
    q_over_d = F.try_divide(qd, d)
    return j.select(
        "user_id", "ticker", "value_date",
        q.alias("shares_held"),
        c.alias("total_cost_basis"),
        s.alias("total_sell_proceeds"),
        p.alias("close_price"),
        F.round(q * p, 2).cast("decimal(38,2)").alias("current_market_value"),
        F.round(q * p - c + s, 2).cast("decimal(38,2)").alias("total_pnl"),
        round_double(sd - cd * (1 - q_over_d), 2).alias("realized_pnl"),
        round_double(qd * pd - cd * q_over_d, 2).alias("unrealized_pnl"),
        *carry,
    )


def fct_user_pnl(trades: DataFrame, prices: DataFrame) -> DataFrame:
    """Daily profit and loss per user and ticker (see :func:`user_pnl_from`)."""
    return user_pnl_from(positions.end_of_day_position(trades), prices)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), built on the staging and position CTEs. DuckDB
# divides decimals in double, so exact means use integers: a non-negative
# ``a / b`` rounded is ``(2 * a + b) // (2 * b)``, with the sign handled apart.

DIM_STOCKS_SQL = "WITH" + """{staged}
SELECT ticker, min(price_date) AS first_date, max(price_date) AS last_date,
       CAST(count(*) AS BIGINT) AS trading_days,
       CAST(min(low_price) AS DECIMAL(19,4)) AS all_time_low,
       CAST(max(high_price) AS DECIMAL(19,4)) AS all_time_high,
       {avg_close} AS avg_close_price,
       {avg_volume} AS avg_daily_volume,
       {avg_return} AS avg_daily_return_pct
FROM stg_prices GROUP BY ticker"""


def _dim_stocks_sql() -> str:
    from tickerlake.operators.staging import STAGED_PRICES_CTE

    # Exact decimal quotient: integers divided with // then placed at 4 decimals.
    def mean4(units_expr: str, count_expr: str, unit_scale: int) -> str:
        k = f"CAST({units_expr} AS HUGEINT)"
        num = f"({k} * {10 ** (4 - unit_scale) if unit_scale <= 4 else 1})"
        return (f"CASE WHEN {count_expr} > 0 THEN CAST(CAST(sign({k}) * ((2 * abs({num}) + {count_expr})"
                f" // (2 * {count_expr})) AS DECIMAL(38,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(19,4)) END")

    avg_close = mean4("sum(close_price) * 100", "count(close_price)", 2)
    avg_return = mean4("sum(daily_return_pct) * 10000", "count(daily_return_pct)", 4)
    vol = "CAST(sum(volume) AS HUGEINT)"
    avg_volume = (f"CASE WHEN count(volume) > 0 THEN CAST(sign({vol}) * ((2 * abs({vol}) + count(volume))"
                  f" // (2 * count(volume))) AS DECIMAL(19,0)) END")
    return DIM_STOCKS_SQL.format(staged=STAGED_PRICES_CTE, avg_close=avg_close,
                                 avg_volume=avg_volume, avg_return=avg_return)


def _dim_users_sql() -> str:
    from tickerlake.operators.staging import STAGED_TRADES_CTE

    return "WITH" + STAGED_TRADES_CTE + """
SELECT user_id, min(transaction_date) AS first_trade_date, max(transaction_date) AS last_trade_date,
       CAST(count(*) AS BIGINT) AS total_trades,
       CAST(count(*) FILTER (WHERE transaction_type = 'BUY') AS BIGINT) AS total_buys,
       CAST(count(*) FILTER (WHERE transaction_type = 'SELL') AS BIGINT) AS total_sells,
       CAST(count(DISTINCT ticker) AS BIGINT) AS unique_stocks_traded,
       CAST(round(sum(trade_value), 2) AS DECIMAL(38,2)) AS total_trade_volume
FROM stg_trades GROUP BY user_id"""


def _fct_daily_portfolio_value_sql() -> str:
    from tickerlake.operators.staging import STAGED_PRICES_CTE, STAGED_TRADES_CTE

    return ("WITH" + STAGED_PRICES_CTE + "," + STAGED_TRADES_CTE + positions.RUNNING_BOOK_CTE
            + positions.MARK_TO_CLOSE_CTE + """
SELECT user_id, value_date,
       CAST(round(sum(position_value), 2) AS DECIMAL(38,2)) AS total_portfolio_value,
       CAST(count(DISTINCT ticker) AS BIGINT) AS stocks_held
FROM marked WHERE cumulative_shares > 0
GROUP BY user_id, value_date""")


def _fct_user_pnl_sql() -> str:
    from tickerlake.operators.staging import STAGED_PRICES_CTE, STAGED_TRADES_CTE

    rnd = "(sign({x}) * CAST(floor(abs({x}) * 100 + 0.5) AS DOUBLE) / 100 + 0.0)"
    realized = rnd.format(x="(S - C * (1 - q / D))")
    unrealized = rnd.format(x="(q * P - C * q / D)")
    return ("WITH" + STAGED_PRICES_CTE + "," + STAGED_TRADES_CTE + positions.END_OF_DAY_CTE + """,
pnl AS (
    SELECT e.user_id, e.ticker, e.transaction_date AS value_date,
           e.cumulative_shares AS shares_held, e.cumulative_cost_basis AS total_cost_basis,
           e.cumulative_sell_proceeds AS total_sell_proceeds, p.close_price,
           CAST(e.cumulative_shares AS DOUBLE) AS q, CAST(e.cumulative_cost_basis AS DOUBLE) AS C,
           CAST(e.cumulative_sell_proceeds AS DOUBLE) AS S, CAST(p.close_price AS DOUBLE) AS P,
           nullif(CAST(e.cumulative_shares AS DOUBLE)
                  + CAST(e.cumulative_sell_proceeds AS DOUBLE) / CAST(p.close_price AS DOUBLE), 0) AS D
    FROM eod e JOIN stg_prices p ON e.ticker = p.ticker AND e.transaction_date = p.price_date
    WHERE e.cumulative_shares >= 0
)
SELECT user_id, ticker, value_date, shares_held, total_cost_basis, total_sell_proceeds, close_price,
       CAST(round(shares_held * close_price, 2) AS DECIMAL(38,2)) AS current_market_value,
       CAST(round(shares_held * close_price - total_cost_basis + total_sell_proceeds, 2) AS DECIMAL(38,2)) AS total_pnl,
       """ + realized + """ AS realized_pnl,
       """ + unrealized + """ AS unrealized_pnl
FROM pnl""")


DIM_STOCKS_REFERENCE_SQL = _dim_stocks_sql()
DIM_USERS_REFERENCE_SQL = _dim_users_sql()
DAILY_PORTFOLIO_VALUE_REFERENCE_SQL = _fct_daily_portfolio_value_sql()
USER_PNL_REFERENCE_SQL = _fct_user_pnl_sql()
