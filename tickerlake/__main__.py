"""Run one job from the command line.

    python -m tickerlake JOB INPUT_FOLDER [OUTPUT_FOLDER]
    python -m tickerlake --list

JOB is a function of :mod:`tickerlake.plans.jobs` (for example
``fct_user_pnl`` or ``daily_batch_run``). INPUT_FOLDER holds the feed tables.
The result is written as Parquet to OUTPUT_FOLDER (replacing it), or its
first rows are shown when no output is given. Spark settings come from the
usual ``spark-submit`` options or ``spark-defaults.conf``. The exit status is 1
when input validation or a step of the nightly batch has failed.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys

from pyspark.sql import SparkSession

from tickerlake.plans import jobs

# Helpers of the jobs module that are not jobs themselves.
_NOT_JOBS = {"loaded_prices", "loaded_trades", "staged_prices", "staged_trades", "watchlist"}


# Jobs whose rows say whether they passed.
_VERDICTS = {"validation_report", "daily_batch_run"}


def available_jobs() -> dict:
    """Every public job: name -> function of (spark, input folder)."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or name in _NOT_JOBS or fn.__module__ != jobs.__name__:
            continue
        if list(inspect.signature(fn).parameters) == ["spark", "data_dir"]:
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tickerlake", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("input")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    if argv is None:
        argv = sys.argv[1:]
    if "--list" in argv:
        print("\n".join(sorted(available_jobs())))
        return 0
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = SparkSession.builder.appName(f"tickerlake-{args.job}").getOrCreate()
    logging.basicConfig(level=logging.INFO)
    result = registry[args.job](spark, args.input)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(20, truncate=False)
    return int(args.job in _VERDICTS and not result.where("status = 'FAILED'").isEmpty())


if __name__ == "__main__":
    sys.exit(main())
