"""Plan shape of the batch jobs: no Python evaluation, no cartesian joins,
filters and column pruning reaching the scan."""

import os

import pytest

from tickerlake.operators import marts
from tickerlake.plans import jobs

SAMPLE = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")

BATCH_JOBS = [
    "stg_stock_prices", "stg_portfolio_transactions", "running_position", "running_cash_flows",
    "end_of_day_position", "mark_to_close", "dim_stocks", "dim_users", "fct_daily_portfolio_value",
    "fct_user_pnl", "latest_snapshot", "top_users", "data_freshness", "missing_tickers",
    "price_anomalies", "daily_completeness", "transaction_summary", "duplicate_bar_keys",
    "duplicate_trade_keys", "validate_inputs", "ingest_gate", "profile_prices", "profile_transactions",
    "approx_dim_users", "moving_average", "ma_signal", "recent_trading_days", "cash_ledger",
    "trade_rule_audit", "decode_bar_messages", "message_rejects", "incremental_gap",
]

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_stays_in_the_jvm_without_cartesian_joins(spark, name):
    plan = _plan(getattr(jobs, name)(spark, SAMPLE))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


def test_staging_pushes_filters_and_prunes_columns(spark):
    plan = _plan(marts.dim_users(jobs.staged_trades(spark, SAMPLE)))
    assert "PushedFilters: [IsNotNull(date), IsNotNull(user_id), IsNotNull(ticker)]" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "_loaded_at" not in scan


def test_user_pnl_shuffles_day_totals_not_trades(spark):
    plan = _plan(marts.fct_user_pnl(jobs.staged_trades(spark, SAMPLE), jobs.staged_prices(spark, SAMPLE)))
    # The trades meet the first exchange only after a map-side partial aggregation.
    lines = plan.splitlines()
    first_exchange = max(i for i, line in enumerate(lines) if "Exchange hashpartitioning(user_id" in line)
    assert "partial_sum" in lines[first_exchange + 1]
