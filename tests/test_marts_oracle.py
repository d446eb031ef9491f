"""Staging, positions and marts against reference SQL on the sample tables."""

import os

import pytest
from oracle import assert_same

from tickerlake.operators import marts, staging
from tickerlake.plans import jobs

FOLDERS = ["sf0.001", "odd"]


def folder(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.mark.parametrize("sf", FOLDERS)
def test_loads(spark, sf):
    assert_same(jobs.loaded_prices(spark, folder(sf)), staging.LOADED_PRICES_SQL, folder(sf))
    assert_same(jobs.loaded_trades(spark, folder(sf)), staging.LOADED_TRADES_SQL, folder(sf))


@pytest.mark.parametrize("sf", FOLDERS)
def test_staging(spark, sf):
    n = assert_same(jobs.stg_stock_prices(spark, folder(sf)), staging.STAGED_PRICES_SQL, folder(sf))
    assert n > 0
    n = assert_same(jobs.stg_portfolio_transactions(spark, folder(sf)), staging.STAGED_TRADES_SQL, folder(sf))
    assert n > 0


@pytest.mark.parametrize("sf", FOLDERS)
def test_dimensions(spark, sf):
    assert_same(jobs.dim_stocks(spark, folder(sf)), marts.DIM_STOCKS_REFERENCE_SQL, folder(sf))
    assert_same(jobs.dim_users(spark, folder(sf)), marts.DIM_USERS_REFERENCE_SQL, folder(sf))


@pytest.mark.parametrize("sf", FOLDERS)
def test_facts(spark, sf):
    n = assert_same(jobs.fct_daily_portfolio_value(spark, folder(sf)),
                    marts.DAILY_PORTFOLIO_VALUE_REFERENCE_SQL, folder(sf))
    assert n > 0
    n = assert_same(jobs.fct_user_pnl(spark, folder(sf)), marts.USER_PNL_REFERENCE_SQL, folder(sf))
    assert n > 0
