"""The command-line runner lists every job and writes a result."""

import os

from tickerlake.__main__ import available_jobs, main

SAMPLE = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_every_job_is_listed():
    names = available_jobs()
    assert {"fct_user_pnl", "daily_batch_run", "stream_to_pnl", "validate_inputs"} <= set(names)
    assert "staged_trades" not in names


def test_a_job_writes_its_result(spark, tmp_path):
    out = str(tmp_path / "dim_stocks")
    assert main(["dim_stocks", SAMPLE, out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(out).select("ticker").distinct().count() > 0


def test_a_failed_validation_fails_the_command(spark, tmp_path):
    # The sample feeds hold missing cells, so validation fails.
    assert main(["validation_report", SAMPLE, str(tmp_path / "report")]) == 1


def test_input_folders_do_not_share_tables(spark):
    from tickerlake.session import job_root

    assert job_root(spark, "dim_stocks", SAMPLE) == job_root(spark, "dim_stocks", SAMPLE + "/")
    assert job_root(spark, "dim_stocks", SAMPLE) != job_root(spark, "dim_stocks", SAMPLE + "1")
