"""Runnable jobs: each takes a session and a folder of input tables.

Every function here reads the feed tables it needs from ``data_dir`` (one
Parquet table per feed, named as in the warehouse: ``price_bars``,
``trade_ledger``, ``bar_messages``, ``trade_messages``, ``watchlist``), runs
one piece of the pipeline and returns its result as a DataFrame. Jobs that
write tables keep them under :func:`tickerlake.session.job_root`.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.operators import (activity, drift, history, incremental, lots, marts, monitors, positions, quality, repair,
                                  restatements, risk, signals)
from tickerlake.operators.staging import stage_prices, stage_trades
from tickerlake.plans import batch
from tickerlake.plans.pnl_mart import PnlMart
from tickerlake.plans.warehouse import MARTS, STAGING, Warehouse
from tickerlake.session import job_root, materialize, table_path
from tickerlake import schemas
from tickerlake.sources import feeds, files, messages
from tickerlake.streaming import deliveries
from tickerlake.streaming import ingest as stream_ingest
from tickerlake.streaming import monitors as stream_monitors
from tickerlake.streaming import portfolio


log = logging.getLogger(__name__)


# -- inputs -----------------------------------------------------------------

def loaded_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the raw price table as the batch load stores them."""
    return feeds.conform_prices(feeds.read_price_feed(spark, table_path(data_dir, "price_bars"))).rows


def loaded_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the raw trade table as the batch load stores them."""
    return feeds.conform_trades(feeds.read_trade_feed(spark, table_path(data_dir, "trade_ledger"))).rows


def staged_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_prices(loaded_prices(spark, data_dir))


def staged_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_trades(loaded_trades(spark, data_dir))


def watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.read_watchlist(spark, table_path(data_dir, "watchlist"))


def _store(spark: SparkSession, data_dir: str, layer: str, name: str, df: DataFrame) -> DataFrame:
    """Write one model's table and return it read back."""
    return Warehouse(spark, job_root(spark, name, data_dir)).materialize(df, layer, name)


# -- staging ------------------------------------------------------------------

def stg_stock_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged daily bars from the batch price feed, stored as a table."""
    return _store(spark, data_dir, STAGING, "stg_stock_prices", staged_prices(spark, data_dir))


def stg_portfolio_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged trades from the batch trade feed, stored as a table."""
    return _store(spark, data_dir, STAGING, "stg_portfolio_transactions", staged_trades(spark, data_dir))


def clean_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repaired trades, stored as a table; unusable rows are stored beside it, each with its reason."""
    rows = repair.respelled(loaded_trades(spark, data_dir))
    _store(spark, data_dir, STAGING, "quarantined_trades", repair.quarantined(rows))
    return _store(spark, data_dir, STAGING, "clean_trades", repair.clean_trades(rows))


# -- positions ------------------------------------------------------------------

def running_position(spark: SparkSession, data_dir: str) -> DataFrame:
    return positions.running_position(staged_trades(spark, data_dir))


def running_cash_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return positions.running_cash_flows(staged_trades(spark, data_dir))


def end_of_day_position(spark: SparkSession, data_dir: str) -> DataFrame:
    return positions.end_of_day_position(staged_trades(spark, data_dir))


def mark_to_close(spark: SparkSession, data_dir: str) -> DataFrame:
    trades = staged_trades(spark, data_dir)
    return positions.mark_to_close(positions.running_position(trades), staged_prices(spark, data_dir), trades)


# -- marts ------------------------------------------------------------------------

def dim_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return _store(spark, data_dir, MARTS, "dim_stocks", marts.dim_stocks(staged_prices(spark, data_dir)))


def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return _store(spark, data_dir, MARTS, "dim_users", marts.dim_users(staged_trades(spark, data_dir)))


def fct_daily_portfolio_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return _store(spark, data_dir, MARTS, "fct_daily_portfolio_value", _portfolio_value(spark, data_dir))


def fct_user_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    return _store(spark, data_dir, MARTS, "fct_user_pnl",
                  marts.fct_user_pnl(staged_trades(spark, data_dir), staged_prices(spark, data_dir)))


def realized_pnl_fifo(spark: SparkSession, data_dir: str) -> DataFrame:
    return lots.realized_pnl_fifo(staged_trades(spark, data_dir), staged_prices(spark, data_dir))


def pnl_by_runs(spark: SparkSession, data_dir: str, run_ends: list[dt.date], root: str) -> DataFrame:
    """Keep the profit and loss mart under ``root`` up to date over several runs.

    Each run takes the loads after the run before, up to and including its own
    UTC day; one more run takes the rest.
    """
    mart = PnlMart(spark, root)
    prices, trades = loaded_prices(spark, data_dir), loaded_trades(spark, data_dir)
    day = incremental.utc_day(F.col("_loaded_at"))
    bounds = [None, *run_ends, None]
    for run, (after, upto) in enumerate(zip(bounds, bounds[1:]), 1):
        new = (F.lit(True) if after is None else day > F.lit(after)) & (F.lit(True) if upto is None else day <= F.lit(upto))
        mart.apply(stage_trades(trades.where(new)), stage_prices(prices.where(new)), run)
    return mart.read(len(bounds) - 1)


RUN_ENDS = [dt.date(2024, 11, 30), dt.date(2024, 12, 30), dt.date(2024, 12, 31)]


def maintain_user_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profit and loss mart after a first build and three nightly updates, with the run that last changed each row."""
    return pnl_by_runs(spark, data_dir, RUN_ENDS, job_root(spark, "maintain_user_pnl", data_dir))


# -- monitors -------------------------------------------------------------------

# Day the freshness monitors measure age against: the first business day after
# the feeds end. The monitors themselves take any date (today by default).
FRESHNESS_AS_OF = dt.date(2025, 1, 3)


def _portfolio_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.fct_daily_portfolio_value(staged_trades(spark, data_dir), staged_prices(spark, data_dir))


def _stored_portfolio_value(spark: SparkSession, data_dir: str) -> DataFrame:
    # The latest-date filter reads the table twice (its maximum, then its
    # rows); storing the mart once keeps that from rebuilding it twice.
    return materialize(_portfolio_value(spark, data_dir))


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitors.latest_snapshot(_stored_portfolio_value(spark, data_dir))


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitors.top_users(_stored_portfolio_value(spark, data_dir))


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    prices, trades = _staged_tables(spark, data_dir, "row_counts")
    return monitors.row_counts({
        "stg_stock_prices": prices,
        "stg_portfolio_transactions": trades,
        "dim_users": marts.dim_users(trades),
        "dim_stocks": marts.dim_stocks(prices),
        "fct_daily_portfolio_value": marts.fct_daily_portfolio_value(trades, prices),
    })


def data_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitors.data_freshness(staged_prices(spark, data_dir), FRESHNESS_AS_OF)


def missing_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitors.missing_tickers(staged_prices(spark, data_dir), watchlist(spark, data_dir))


def price_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitors.price_anomalies(staged_prices(spark, data_dir))


def daily_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitors.daily_completeness(staged_prices(spark, data_dir), watchlist(spark, data_dir))


def transaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitors.transaction_summary(staged_trades(spark, data_dir))


def distinct_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitors.distinct_tickers(staged_prices(spark, data_dir))


def duplicate_bar_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitors.duplicate_bar_keys(staged_prices(spark, data_dir))


def duplicate_trade_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitors.duplicate_trade_keys(staged_trades(spark, data_dir))


# -- quality ----------------------------------------------------------------------

def _feed_paths(data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, "price_bars"), table_path(data_dir, "trade_ledger")


def validate_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    prices, trades = _feed_paths(data_dir)
    return quality.validate_inputs(spark, prices, trades, watchlist(spark, data_dir))


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the inputs, save every result as a timestamped JSON report, and
    return the per-suite summary (the job's verdict is its 'overall' row)."""
    results = validate_inputs(spark, data_dir)
    quality.save_report(results, f"{job_root(spark, 'validation_report', data_dir)}/reports")
    return quality.validation_summary(results)


def _staged_tables(spark: SparkSession, data_dir: str, job: str) -> tuple[DataFrame, DataFrame]:
    """Both staged tables, stored once for a job that reads them several times."""
    wh = Warehouse(spark, job_root(spark, job, data_dir))
    return (wh.materialize(staged_prices(spark, data_dir), STAGING, "stg_stock_prices"),
            wh.materialize(staged_trades(spark, data_dir), STAGING, "stg_portfolio_transactions"))


def test_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store every model once, and run all model tests on the stored tables."""
    prices, trades = _staged_tables(spark, data_dir, "test_models")
    built = batch.build_marts_from(Warehouse(spark, job_root(spark, "test_models", data_dir)), prices, trades)
    tables = {"stg_stock_prices": prices, "stg_portfolio_transactions": trades, **built}
    return quality.test_models(tables, watchlist(spark, data_dir))


test_models.__test__ = False


def assert_high_gte_low(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.assert_high_gte_low(staged_prices(spark, data_dir))


def assert_prices_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.assert_prices_positive(staged_prices(spark, data_dir))


def assert_no_negative_portfolio_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.assert_no_negative_portfolio_value(_portfolio_value(spark, data_dir))


def ingest_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per feed whether it may be loaded, and load the feeds that may; the others stay unwritten."""
    prices, trades = _feed_paths(data_dir)
    gate = materialize(quality.ingest_gate(feeds.read_price_feed(spark, prices), feeds.read_trade_feed(spark, trades)))
    root = job_root(spark, "ingest_gate", data_dir)
    loads = {"prices": (feeds.load_prices, prices), "trades": (feeds.load_trades, trades)}
    for row in gate.collect():
        if row["passed"]:
            load, path = loads[row["feed"]]
            load(spark, path, f"{root}/raw/{row['feed']}", f"{root}/rejects/{row['feed']}")
        else:
            log.warning("feed %s has missing or impossible values and is not loaded", row["feed"])
    return gate


def profile_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.profile_prices(feeds.read_price_feed(spark, _feed_paths(data_dir)[0]))


def profile_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.profile_transactions(feeds.read_trade_feed(spark, _feed_paths(data_dir)[1]))


def approx_profile_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.profile_transactions(feeds.read_trade_feed(spark, _feed_paths(data_dir)[1]),
                                        distinct=quality.estimated_distinct)


def approx_dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.dim_users(staged_trades(spark, data_dir),
                           distinct_tickers=quality.estimated_distinct("ticker"))


def active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Different accounts and tickers traded in the day, week, month and year up to every trade day."""
    summaries = _store(spark, data_dir, MARTS, "daily_activity", activity.daily_activity(staged_trades(spark, data_dir)))
    return activity.active_accounts(summaries)


def load_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every nightly load of both feeds judged by value bounds learnt from all earlier loads."""
    values = drift.load_values(loaded_prices(spark, data_dir), "prices").unionByName(
        drift.load_values(loaded_trades(spark, data_dir), "trades"))
    return drift.load_drift(values, _store(spark, data_dir, STAGING, "load_summaries", drift.load_summaries(values)))


# -- signals ------------------------------------------------------------------------

def moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return signals.moving_average(staged_prices(spark, data_dir))


def ma_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    return signals.ma_signal(staged_prices(spark, data_dir))


def recent_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return signals.recent_trading_days(staged_prices(spark, data_dir))


def cash_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return signals.cash_ledger(staged_trades(spark, data_dir))


def trade_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return signals.trade_rule_audit(staged_trades(spark, data_dir), staged_prices(spark, data_dir))


# -- histories ------------------------------------------------------------------------

def price_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.price_versions(loaded_prices(spark, data_dir))


def position_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.position_history(staged_trades(spark, data_dir), loaded_prices(spark, data_dir))


def account_equity(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.account_equity(staged_trades(spark, data_dir), loaded_prices(spark, data_dir))


def price_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.price_adjustments(loaded_prices(spark, data_dir))


def value_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    return restatements.value_restatements(loaded_trades(spark, data_dir), loaded_prices(spark, data_dir))


def portfolio_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.portfolio_risk(staged_trades(spark, data_dir), loaded_prices(spark, data_dir))


def backtest_ma_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.backtest_ma_rule(staged_prices(spark, data_dir))


def reconcile_price_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch feed's staged bars beside those of the message feed, consumed to its end first."""
    paths = _consume_and_stage(spark, data_dir, messages.PRICES, "reconcile_price_routes")
    streamed = stream_ingest.read_sink(spark, paths.staged, schemas.STAGED_PRICES)
    return history.reconcile_price_routes(staged_prices(spark, data_dir), streamed)


# -- loads, messages and files ---------------------------------------------------------

def _loads(spark: SparkSession, data_dir: str, job: str) -> dict[str, feeds.LoadResult]:
    root = job_root(spark, job, data_dir)
    prices, trades = _feed_paths(data_dir)
    return {
        "stock_prices": feeds.load_prices(spark, prices, f"{root}/raw/stock_prices",
                                          f"{root}/rejects/stock_prices"),
        "portfolio_transactions": feeds.load_trades(spark, trades, f"{root}/raw/portfolio_transactions",
                                                    f"{root}/rejects/portfolio_transactions"),
    }


def load_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-refresh load of the bar feed; returns the stored raw price table."""
    root = job_root(spark, "load_price_bars", data_dir)
    return feeds.load_prices(spark, _feed_paths(data_dir)[0], f"{root}/raw/stock_prices",
                             f"{root}/rejects/stock_prices").table


def load_trade_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-refresh load of the trade feed; returns the stored raw trade table."""
    root = job_root(spark, "load_trade_ledger", data_dir)
    return feeds.load_trades(spark, _feed_paths(data_dir)[1], f"{root}/raw/portfolio_transactions",
                             f"{root}/rejects/portfolio_transactions").table


def load_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both feeds and report rows offered against rows stored."""
    return feeds.reconcile(_loads(spark, data_dir, "load_reconcile"))


def _messages(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return feeds.read_messages(spark, table_path(data_dir, name))


def decode_bar_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.decode(_messages(spark, data_dir, "bar_messages"), messages.PRICES).rows


def decode_trade_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.decode(_messages(spark, data_dir, "trade_messages"), messages.TRADES).rows


def message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    bars = messages.decode(_messages(spark, data_dir, "bar_messages"), messages.PRICES).rejects
    trades = messages.decode(_messages(spark, data_dir, "trade_messages"), messages.TRADES).rejects
    return bars.unionByName(trades)


def publish_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the conformed batch rows as topic messages, write each feed's
    messages to its folder, and return what was written."""
    root = job_root(spark, "publish_messages", data_dir)
    out = None
    for feed, rows in ((messages.PRICES, loaded_prices(spark, data_dir)),
                       (messages.TRADES, loaded_trades(spark, data_dir))):
        path = f"{root}/topics/{feed.name}"
        messages.write_messages(messages.encode(rows, feed), path)
        back = spark.read.text(path).select(F.lit(feed.name).alias("feed"), "value")
        out = back if out is None else out.unionByName(back)
    return out


EXPORT_COLUMNS = ["date", "ticker", "open", "high", "low", "close", "volume",
                  "user_id", "shares", "price", "action", "value"]


def export_feed_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both conformed feeds as headed CSV folders and read them back."""
    root = job_root(spark, "export_feed_csv", data_dir)
    out = None
    for feed, rows, schema in (("prices", loaded_prices(spark, data_dir), schemas.RAW_PRICES),
                               ("trades", loaded_trades(spark, data_dir), schemas.RAW_TRADES)):
        path = f"{root}/{feed}_csv"
        files.write_csv(rows.drop("_loaded_at"), path)
        back = files.read_csv(spark, path, schema)
        shaped = back.select(F.lit(feed).alias("feed"), *[
            (F.col(c) if c in back.columns else F.lit(None).cast(_export_type(c))).alias(c)
            for c in EXPORT_COLUMNS])
        out = shaped if out is None else out.unionByName(shaped)
    return out


def _export_type(column: str):
    for schema in (schemas.RAW_PRICES, schemas.RAW_TRADES):
        if column in schema.fieldNames():
            return schema[column].dataType
    raise KeyError(column)


# -- incremental staging ------------------------------------------------------------------

# Load time (UTC) that splits the feeds into an older table and a newer batch
# in the merge jobs below; the explicit offset keeps it independent of the
# session time zone.
MERGE_CUTOFF = "2024-10-01 00:00:00+00:00"


def _run_day(df: DataFrame) -> DataFrame:
    return df.withColumn("_run", incremental.utc_day(F.col("_loaded_at")))


def _stage_by_runs(spark: SparkSession, loaded: DataFrame, stage, path: str, keys: list[str], date_col: str) -> DataFrame:
    """Store the staged table that all nightly runs but the last have left, and do the last run on it.

    The earlier runs are worked out in one pass, as each only appends days after the table's latest date.
    """
    runs = _run_day(loaded)
    last = runs.agg(F.max("_run")).first()[0]
    earlier = incremental.replay_runs(stage(runs.where(F.col("_run") < F.lit(last)), carry=("_run",)), "_run", date_col)
    incremental.write_staged(earlier, path, date_col)
    batch = stage(runs.where(F.col("_run") == F.lit(last)))
    incremental.run_incremental(spark, path, batch, keys, date_col)
    return incremental.read_staged(spark, path, batch.schema)


def stage_prices_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged price table, stored by month, after the nightly runs over all loads."""
    path = f"{job_root(spark, 'stage_prices_incremental', data_dir)}/staging/stg_stock_prices"
    return _stage_by_runs(spark, loaded_prices(spark, data_dir), stage_prices, path, schemas.PRICE_KEYS, "price_date")


def stage_trades_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    path = f"{job_root(spark, 'stage_trades_incremental', data_dir)}/staging/stg_portfolio_transactions"
    return _stage_by_runs(spark, loaded_trades(spark, data_dir), stage_trades, path, schemas.TRADE_KEYS, "transaction_date")


def incremental_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    staged = stage_prices(_run_day(loaded_prices(spark, data_dir)), carry=("_run",))
    return incremental.incremental_gap(staged, "_run", "price_date")


def _split_at_cutoff(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    loaded = loaded_prices(spark, data_dir)
    cutoff = F.lit(MERGE_CUTOFF).cast("timestamp")
    return loaded.where(F.col("_loaded_at") < cutoff), loaded.where(F.col("_loaded_at") >= cutoff)


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows loaded after the cutoff that an incremental run would take."""
    older, newer = _split_at_cutoff(spark, data_dir)
    return incremental.high_water_mark(newer, stage_prices(older), "date", "price_date")


def keyed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the staged prices loaded before the cutoff, merge the later ones
    by (price_date, ticker) rewriting only the touched months, return the table."""
    older, newer = _split_at_cutoff(spark, data_dir)
    path = f"{job_root(spark, 'keyed_upsert', data_dir)}/staging/stg_stock_prices"
    incremental.write_staged(stage_prices(older), path, "price_date")
    incremental.upsert_table(spark, path, stage_prices(newer), schemas.PRICE_KEYS, "price_date")
    return incremental.read_staged(spark, path, schemas.STAGED_PRICES)


def schema_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a later staged batch without ``volume`` into an older table
    without ``daily_range``; the table takes the batch's columns."""
    older, newer = _split_at_cutoff(spark, data_dir)
    target = stage_prices(older).drop("daily_range")
    batch = stage_prices(newer).drop("volume")
    path = f"{job_root(spark, 'schema_sync', data_dir)}/staging/stg_stock_prices"
    incremental.write_staged(incremental.schema_sync(target, batch, schemas.PRICE_KEYS), path, "price_date")
    return incremental.read_staged(spark, path, batch.schema)


# -- whole jobs -------------------------------------------------------------------------------

def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild staging and the four marts from the batch feeds; row counts per model."""
    wh = Warehouse(spark, job_root(spark, "build_marts", data_dir))
    return batch.build_marts(wh, loaded_prices(spark, data_dir).drop("_loaded_at"),
                             loaded_trades(spark, data_dir).drop("_loaded_at"))


def daily_batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nightly batch with default settings; one status row per step."""
    wh = Warehouse(spark, job_root(spark, "daily_batch_run", data_dir))
    prices, trades = _feed_paths(data_dir)
    return batch.daily_batch_run(spark, wh, prices, trades, watchlist(spark, data_dir))


def monitoring_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """All seven monitors over stored staged and mart tables, published together."""
    wh = Warehouse(spark, job_root(spark, "monitoring_dashboard", data_dir))
    return batch.monitoring_dashboard(wh, staged_prices(spark, data_dir), staged_trades(spark, data_dir),
                                      watchlist(spark, data_dir), FRESHNESS_AS_OF)


# -- streams ------------------------------------------------------------------------------------

def _stream_paths(spark: SparkSession, data_dir: str, feed: messages.Feed,
                  job: str) -> stream_ingest.FeedPaths:
    # Checkpoints remember which messages were consumed: a job over one input folder resumes where it last
    # stopped, in this application or an earlier one.
    return stream_ingest.FeedPaths(f"{job_root(spark, f'streams/{job}', data_dir)}/{feed.name}")


_TOPICS = {"prices": "bar_messages", "trades": "trade_messages"}


def _consume(spark: SparkSession, data_dir: str, feed: messages.Feed, job: str) -> stream_ingest.FeedPaths:
    """Run one feed's consumer until it has taken every pending message."""
    paths = _stream_paths(spark, data_dir, feed, job)
    source = stream_ingest.message_stream(spark, table_path(data_dir, _TOPICS[feed.name]))
    stream_ingest.drain(stream_ingest.start_ingest(source, feed, paths))
    return paths


def _consume_and_stage(spark: SparkSession, data_dir: str, feed: messages.Feed,
                       job: str) -> stream_ingest.FeedPaths:
    paths = _consume(spark, data_dir, feed, job)
    stream_ingest.drain([stream_ingest.start_staging(spark, feed, paths)])
    return paths


def ingest_bar_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the bar topic into the raw stream price table; return the table."""
    paths = _consume(spark, data_dir, messages.PRICES, "ingest_bar_stream")
    return stream_ingest.read_sink(spark, paths.raw, stream_ingest.raw_stream_schema(messages.PRICES))


def ingest_trade_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the trade topic into the raw stream trade table; return the table."""
    paths = _consume(spark, data_dir, messages.TRADES, "ingest_trade_stream")
    return stream_ingest.read_sink(spark, paths.raw, stream_ingest.raw_stream_schema(messages.TRADES))


def stream_both_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both consumers side by side from the earliest message, drain them,
    and report what each appended and rejected. A later call goes on from
    there: without new messages it reports zeros."""
    root = job_root(spark, "streams/stream_both_feeds", data_dir)
    return stream_ingest.run_feeds(spark, {
        messages.PRICES: table_path(data_dir, _TOPICS["prices"]),
        messages.TRADES: table_path(data_dir, _TOPICS["trades"]),
    }, root)


def stream_stage_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = _consume_and_stage(spark, data_dir, messages.PRICES, "stream_stage_prices")
    return stream_ingest.read_sink(spark, paths.staged, schemas.STAGED_PRICES)


def stream_stage_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = _consume_and_stage(spark, data_dir, messages.TRADES, "stream_stage_trades")
    return stream_ingest.read_sink(spark, paths.staged, schemas.STAGED_TRADES)


def _published(spark: SparkSession, path: str, none: DataFrame) -> DataFrame:
    """What a monitor has published; ``none`` while no message has arrived."""
    try:
        return spark.read.schema(none.schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return none


def stream_data_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = _consume_and_stage(spark, data_dir, messages.PRICES, "stream_data_freshness")
    out = f"{paths.root}/monitors/freshness"
    stream_ingest.drain([stream_monitors.start_freshness(
        spark, paths.staged, out, paths.checkpoint("freshness"), FRESHNESS_AS_OF)])
    none = monitors.data_freshness(spark.createDataFrame([], schemas.STAGED_PRICES), FRESHNESS_AS_OF)
    return _published(spark, out, none).orderBy("ticker")


def stream_transaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = _consume_and_stage(spark, data_dir, messages.TRADES, "stream_transaction_summary")
    out = f"{paths.root}/monitors/transaction_summary"
    stream_ingest.drain([stream_monitors.start_transaction_summary(
        spark, paths.staged, out, paths.checkpoint("transaction_summary"))])
    none = monitors.transaction_summary(spark.createDataFrame([], schemas.STAGED_TRADES))
    return _published(spark, out, none).orderBy(F.col("transaction_type").asc_nulls_last())


def stream_price_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = _consume_and_stage(spark, data_dir, messages.PRICES, "stream_price_anomalies")
    out = f"{paths.root}/monitors/price_anomalies"
    stream_ingest.drain([stream_monitors.start_price_anomalies(
        spark, paths.staged, out, paths.checkpoint("price_anomalies"))])
    return stream_monitors.read_price_anomalies(spark, out)


def stream_first_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message of both topics once, without copies sent again within 30 days."""
    found = []
    for feed in (messages.PRICES, messages.TRADES):
        paths = _stream_paths(spark, data_dir, feed, "stream_first_deliveries")
        source = stream_ingest.message_stream(spark, table_path(data_dir, _TOPICS[feed.name]))
        stream_ingest.drain(deliveries.start_first_deliveries(source, feed, paths))
        found.append(deliveries.read_deliveries(spark, paths))
    return found[0].unionByName(found[1])


def live_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's holdings at the latest close, after both topics are consumed to their end.

    ``python -m tickerlake.consume`` keeps the same portfolio running.
    """
    price_paths = _consume_and_stage(spark, data_dir, messages.PRICES, "live_portfolio")
    trade_paths = _consume_and_stage(spark, data_dir, messages.TRADES, "live_portfolio")
    root = job_root(spark, "streams/live_portfolio", data_dir)
    table = portfolio.portfolio_table(spark, f"{root}/portfolio")
    stream_ingest.drain([portfolio.start_portfolio(
        spark, trade_paths.staged, price_paths.staged, table, f"{root}/_checkpoints/portfolio")])
    return portfolio.read_portfolio(table)


def stream_to_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both topics streamed into raw tables and staged; the four marts built
    from the staged stream tables; returns the profit and loss mart."""
    price_paths = _consume_and_stage(spark, data_dir, messages.PRICES, "stream_to_pnl")
    trade_paths = _consume_and_stage(spark, data_dir, messages.TRADES, "stream_to_pnl")
    prices = stream_ingest.read_sink(spark, price_paths.staged, schemas.STAGED_PRICES)
    trades = stream_ingest.read_sink(spark, trade_paths.staged, schemas.STAGED_TRADES)
    wh = Warehouse(spark, f"{price_paths.root.rsplit('/', 1)[0]}/warehouse")
    return batch.build_marts_from(wh, prices, trades)["fct_user_pnl"]
