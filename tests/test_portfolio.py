"""The live portfolio equals one pass over all messages, whatever their order and however often it is stopped."""

import os

import pytest
from oracle import assert_same
from tickerlake.plans import jobs
from tickerlake.streaming import portfolio


def _folder(sf):
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_portfolio_job_matches_reference_sql(spark, sf):
    assert assert_same(jobs.live_portfolio(spark, _folder(sf)), portfolio.LIVE_PORTFOLIO_SQL, _folder(sf)) > 0
