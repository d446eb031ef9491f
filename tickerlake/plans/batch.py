"""Whole jobs: the mart build, the nightly batch and the monitoring dashboard."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake import schemas
from tickerlake.operators import incremental, marts, monitors, quality
from tickerlake.operators.staging import stage_prices, stage_trades
from tickerlake.plans.warehouse import MARTS, RAW, STAGING, Warehouse
from tickerlake.sources import feeds

log = logging.getLogger(__name__)


def build_marts_from(wh: Warehouse, prices: DataFrame, trades: DataFrame) -> dict[str, DataFrame]:
    """Build the four marts from staged tables and store each in the mart layer.

    Returns every mart, read back from storage and registered by name.
    """
    return {
        "dim_stocks": wh.materialize(marts.dim_stocks(prices), MARTS, "dim_stocks"),
        "dim_users": wh.materialize(marts.dim_users(trades), MARTS, "dim_users"),
        "fct_daily_portfolio_value": wh.materialize(
            marts.fct_daily_portfolio_value(trades, prices), MARTS, "fct_daily_portfolio_value"),
        "fct_user_pnl": wh.materialize(marts.fct_user_pnl(trades, prices), MARTS, "fct_user_pnl"),
    }


def build_marts(wh: Warehouse, raw_prices: DataFrame, raw_trades: DataFrame) -> DataFrame:
    """Rebuild both staged tables and the four marts in full; report row counts.

    Staged tables are stored first and the marts are built from the stored
    copies, so every mart reads staging once from disk instead of re-running
    the raw feeds' plans.
    """
    prices = wh.materialize_staged(stage_prices(raw_prices), "stg_stock_prices", "price_date")
    trades = wh.materialize_staged(stage_trades(raw_trades), "stg_portfolio_transactions",
                                   "transaction_date")
    tables = {"stg_stock_prices": prices, "stg_portfolio_transactions": trades,
              **build_marts_from(wh, prices, trades)}
    return monitors.row_counts(tables).select("table_name", "row_count")


def monitoring_dashboard(wh: Warehouse, prices: DataFrame, trades: DataFrame, expected: DataFrame,
                         as_of=None) -> DataFrame:
    """Run the seven health monitors over stored staged and mart tables and
    publish them together: each monitor's rows are stored under
    ``monitoring/<name>`` and returned as ``(monitor, result)`` with the row
    as JSON."""
    staged_p = wh.materialize_staged(prices, "stg_stock_prices", "price_date")
    staged_t = wh.materialize_staged(trades, "stg_portfolio_transactions", "transaction_date")
    built = build_marts_from(wh, staged_p, staged_t)
    results = {
        "row_counts": monitors.row_counts({
            "stg_stock_prices": staged_p, "stg_portfolio_transactions": staged_t,
            "dim_users": built["dim_users"], "dim_stocks": built["dim_stocks"],
            "fct_daily_portfolio_value": built["fct_daily_portfolio_value"]}),
        "data_freshness": monitors.data_freshness(staged_p, as_of),
        "missing_tickers": monitors.missing_tickers(staged_p, expected),
        "price_anomalies": monitors.price_anomalies(staged_p),
        "top_users": monitors.top_users(built["fct_daily_portfolio_value"]),
        "daily_completeness": monitors.daily_completeness(staged_p, expected),
        "transaction_summary": monitors.transaction_summary(staged_t),
    }
    out = None
    for name, df in results.items():
        stored = wh.materialize(df, "monitoring", name)
        rows = stored.select(F.lit(name).alias("monitor"), F.to_json(F.struct(*stored.columns)).alias("result"))
        out = rows if out is None else out.unionByName(rows)
    return out


STEPS = ["validate", "load_prices", "load_trades", "stage_prices", "stage_trades", "marts", "test"]


def daily_batch_run(spark: SparkSession, wh: Warehouse, price_path: str, trade_path: str,
                    expected: DataFrame, full_refresh: bool = False,
                    price_bounds=quality.PRICE_ROW_BOUNDS,
                    trade_bounds=quality.TRADE_ROW_BOUNDS) -> DataFrame:
    """The nightly batch: validate, load, stage, build marts, test.

    Stops at the first failed step; every later step is SKIPPED and writes
    nothing. ``validate`` and ``test`` fail when any check fails, other steps
    when they raise. Staging is incremental unless ``full_refresh`` or the
    staged table does not exist yet. Returns ``(seq, step, status)``.
    """
    status: dict[str, str] = {}
    state: dict[str, object] = {}

    def validate():
        results = quality.validate_inputs(spark, price_path, trade_path, expected, price_bounds, trade_bounds)
        saved = quality.save_report(results, wh.path("reports", "validation"))
        return bool(spark.read.json(saved).agg(F.bool_and("success")).first()[0])

    def load_prices():
        state["prices"] = feeds.load_prices(spark, price_path, wh.path(RAW, "stock_prices"),
                                            wh.path("rejects", "stock_prices")).table
        return True

    def load_trades():
        state["trades"] = feeds.load_trades(spark, trade_path, wh.path(RAW, "portfolio_transactions"),
                                            wh.path("rejects", "portfolio_transactions")).table
        return True

    def stage(raw_key, name, stage_fn, keys, date_col, schema):
        def run():
            path = wh.path(STAGING, name)
            raw = state[raw_key].drop("_loaded_at")
            incremental.run_incremental(spark, path, stage_fn(raw), keys, date_col, full_refresh)
            state[name] = wh.register(incremental.read_staged(spark, path, schema), name)
            return True
        return run

    def build():
        state["marts"] = build_marts_from(wh, state["stg_stock_prices"], state["stg_portfolio_transactions"])
        return True

    def test():
        tables = {"stg_stock_prices": state["stg_stock_prices"],
                  "stg_portfolio_transactions": state["stg_portfolio_transactions"], **state["marts"]}
        return bool(quality.test_models(tables, expected).agg(F.bool_and("success")).first()[0])

    actions = {
        "validate": validate, "load_prices": load_prices, "load_trades": load_trades,
        "stage_prices": stage("prices", "stg_stock_prices", stage_prices, schemas.PRICE_KEYS,
                              "price_date", schemas.STAGED_PRICES),
        "stage_trades": stage("trades", "stg_portfolio_transactions", stage_trades, schemas.TRADE_KEYS,
                              "transaction_date", schemas.STAGED_TRADES),
        "marts": build, "test": test,
    }
    failed = False
    for step in STEPS:
        if failed:
            status[step] = "SKIPPED"
            continue
        try:
            ok = actions[step]()
        except Exception:
            log.exception("step %s failed", step)
            ok = False
        status[step] = "PASSED" if ok else "FAILED"
        failed = not ok
    rows = [(i + 1, step, status[step]) for i, step in enumerate(STEPS)]
    return spark.createDataFrame(rows, "seq int, step string, status string")
