"""Incremental maintenance of the staged tables.

A nightly run appends only rows dated strictly after the staged table's
latest date (its high-water mark), merges them on the staging key, and
follows added and removed columns. Late rows and restated bars whose day is
not after the mark are lost until a full refresh; :func:`incremental_gap`
shows exactly which.

Stored staged tables are partitioned by month, so a run rewrites only the
months it touches (dynamic partition overwrite) and the high-water filter
prunes whole partitions.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONTH = "month"


def utc_day(ts: Column) -> Column:
    """Calendar day of a UTC instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


# -- building blocks ---------------------------------------------------------------

def latest_date(target: DataFrame, date_col: str):
    """The table-wide latest date (one-row aggregate), or None when empty."""
    return target.agg(F.max(date_col)).first()[0]


def high_water_mark(source: DataFrame, target: DataFrame, source_date: str = "date",
                    target_date: str = "price_date") -> DataFrame:
    """Source rows dated strictly after the target's latest day.

    The mark is read once and applied as a literal bound on the raw
    timestamp (``date >= mark + 1 day``), so the filter is pushed into the
    scan. An empty target takes everything; a NULL date is never kept.
    """
    mark = latest_date(target, target_date)
    keep = F.col(source_date).isNotNull()
    if mark is not None:
        bound = dt.datetime.combine(mark + dt.timedelta(days=1), dt.time())
        kind = source.schema[source_date].dataType
        if isinstance(kind, T.DateType):
            keep = keep & (F.col(source_date) > F.lit(mark))
        else:
            keep = keep & (F.col(source_date) >= F.lit(bound.isoformat(sep=" ")).cast(kind))
    return source.where(keep)


def _same_key(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def keyed_upsert(target: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``target`` whose key is not among the updates, plus every update.

    A key repeated in the updates keeps all its update rows. Keys compare
    exactly, NULL equal to NULL. Only the distinct update keys meet the
    target (an anti-join), so applying the same updates twice is a no-op.
    """
    update_keys = updates.select(*keys).distinct()
    kept = target.join(update_keys, _same_key(target, update_keys, keys), "left_anti")
    return kept.unionByName(updates)


def align(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Reshape ``df`` to ``schema``: new columns NULL, removed ones dropped,
    kept ones cast to their new type."""
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def schema_sync(target: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Merge ``updates`` whose columns differ from the target's: the result
    has the updates' columns; old rows get NULL in new columns."""
    return keyed_upsert(align(target, updates.schema), updates, keys)


def _against_marks(staged: DataFrame, run_col: str, date_col: str) -> DataFrame:
    """Each row with ``_kept``: whether its nightly run takes it, that is, whether
    it is dated after the latest date of every earlier run."""
    per_run = staged.groupBy(run_col).agg(F.max(date_col).alias("_run_max"))
    before = Window.orderBy(run_col).rowsBetween(Window.unboundedPreceding, -1)
    marks = per_run.select(run_col, F.max("_run_max").over(before).alias("_mark"))
    newer = F.col("_mark").isNull() | (F.col(date_col) > F.col("_mark"))
    return staged.join(marks, run_col, "inner").withColumn("_kept", newer).drop(run_col, "_mark")


def replay_runs(staged: DataFrame, run_col: str, date_col: str) -> DataFrame:
    """The staged table after applying nightly runs in ``run_col`` order.

    Equivalent to running them one by one: kept rows are always newer than the
    table, so the merge never replaces an old row and the result is the union
    of the kept rows. The per-run marks come from a window over one row per run
    day, a table bounded by the calendar.
    """
    return _against_marks(staged, run_col, date_col).where("_kept").drop("_kept")


def incremental_gap(staged: DataFrame, run_col: str, date_col: str) -> DataFrame:
    """Staged rows that the nightly runs leave out, compared with a full refresh."""
    return _against_marks(staged, run_col, date_col).where("not _kept").drop("_kept")


# -- stored tables -------------------------------------------------------------------

def with_month(df: DataFrame, date_col: str) -> DataFrame:
    return df.withColumn(MONTH, F.date_trunc("month", F.col(date_col)).cast("date"))


def read_staged(spark: SparkSession, path: str, schema: T.StructType, months=None) -> DataFrame:
    """Read a month-partitioned staged table with an explicit schema (an empty
    partitioned table has no files to infer from), optionally only some months
    (the filter on the partition column prunes the other folders)."""
    full = T.StructType(list(schema.fields) + [T.StructField(MONTH, T.DateType())])
    try:
        table = spark.read.schema(full).parquet(path)
        if months is not None:
            table = table.where(F.col(MONTH).isin(months))
        return table.drop(MONTH)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], schema)
        raise


def write_staged(df: DataFrame, path: str, date_col: str) -> None:
    """Replace the whole staged table (a full refresh)."""
    with_month(df, date_col).write.mode("overwrite").partitionBy(MONTH).parquet(path)


def _scratch(path: str) -> str:
    return f"{path.rstrip('/')}_merge/{uuid.uuid4().hex}"


def _remove(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder this module created in the same run."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def rewrite_months(spark: SparkSession, path: str, merged: DataFrame, date_col: str) -> None:
    """Replace only the months present in ``merged`` (dynamic partition overwrite).

    The merged rows are first written to a scratch folder beside the table and
    read back, so the overwrite never reads the files it replaces.
    """
    scratch = _scratch(path)
    with_month(merged, date_col).write.mode("overwrite").partitionBy(MONTH).parquet(scratch)
    staged_copy = spark.read.parquet(scratch)
    try:
        (staged_copy.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(MONTH).parquet(path))
    finally:
        _remove(spark, scratch)


def upsert_table(spark: SparkSession, path: str, updates: DataFrame, keys: list[str],
                 date_col: str) -> None:
    """Merge ``updates`` into the stored table, rewriting only touched months.

    The touched months are a short list (bounded by the calendar) read once;
    the stored rows of those months alone are read, merged and rewritten.
    """
    months = [r[0] for r in with_month(updates, date_col).select(MONTH).distinct().collect()]
    if not months:
        return
    touched = read_staged(spark, path, updates.schema, months)
    rewrite_months(spark, path, keyed_upsert(touched, updates, keys), date_col)


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The staged table as it is stored; None before its first row."""
    try:
        return spark.read.parquet(path).drop(MONTH)
    except AnalysisException as err:
        if err.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def run_incremental(spark: SparkSession, path: str, staged_batch: DataFrame, keys: list[str],
                    date_col: str, full_refresh: bool = False) -> None:
    """One nightly run of an incremental staged table.

    First run, empty table or ``full_refresh``: build everything. Otherwise
    keep rows after the high-water mark, follow added and removed columns and
    changed types (any of them rewrites the table in the batch's shape), and
    merge the kept rows on ``keys``, rewriting only the months they touch.
    """
    stored = _stored(spark, path)
    if full_refresh or stored is None or stored.isEmpty():
        write_staged(staged_batch, path, date_col)
        return
    fresh = high_water_mark(staged_batch, stored, date_col, date_col)
    if stored.dtypes != staged_batch.dtypes:
        scratch = _scratch(path)
        write_staged(schema_sync(stored, fresh, keys), scratch, date_col)
        write_staged(spark.read.parquet(scratch).drop(MONTH), path, date_col)
        _remove(spark, scratch)
        return
    upsert_table(spark, path, fresh, keys, date_col)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the merge jobs, over the bar feed. The cutoff is
# the load time that splits the feed into an older table and a newer batch.

def _incremental_sql():
    from tickerlake.operators.staging import STAGED_PRICES_CTE

    cutoff = "TIMESTAMPTZ '2024-10-01 00:00:00+00'"
    staged_with_load = STAGED_PRICES_CTE.replace(
        "volume,\n           CAST(high - low", "volume, _loaded_at,\n           CAST(high - low")
    cols = ("price_date, ticker, open_price, high_price, low_price, close_price, volume, "
            "daily_range, daily_return_pct")
    split = "WITH" + staged_with_load + f""",
older AS (SELECT {cols} FROM stg_prices WHERE _loaded_at < {cutoff}),
newer AS (SELECT {cols} FROM stg_prices WHERE _loaded_at >= {cutoff})"""
    upsert = split + f"""
SELECT o.* FROM older o
WHERE NOT EXISTS (SELECT 1 FROM newer n WHERE n.price_date = o.price_date AND n.ticker = o.ticker)
UNION ALL SELECT * FROM newer"""
    sync_cols = ("price_date, ticker, open_price, high_price, low_price, close_price, daily_range, "
                 "daily_return_pct")
    sync = split + f"""
SELECT price_date, ticker, open_price, high_price, low_price, close_price,
       CAST(NULL AS DECIMAL(12,4)) AS daily_range, daily_return_pct
FROM older o
WHERE NOT EXISTS (SELECT 1 FROM newer n WHERE n.price_date = o.price_date AND n.ticker = o.ticker)
UNION ALL SELECT {sync_cols} FROM newer"""
    mark = "WITH" + staged_with_load.replace("stg_prices AS", "stg_all AS", 1) + f""",
older AS (SELECT * FROM stg_all WHERE _loaded_at < {cutoff})
SELECT * FROM raw_prices
WHERE _loaded_at >= {cutoff} AND date IS NOT NULL
  AND (CAST(date AS DATE) > (SELECT max(price_date) FROM older)
       OR (SELECT max(price_date) FROM older) IS NULL)"""
    runs = "WITH" + staged_with_load + f""",
runs AS (
    SELECT run, max(max_date) OVER (ORDER BY run ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
    FROM (SELECT CAST(timezone('UTC', _loaded_at) AS DATE) AS run, max(price_date) AS max_date
          FROM stg_prices GROUP BY 1)
),
replayed AS (
    SELECT {', '.join('s.' + c.strip() for c in cols.split(','))}
    FROM stg_prices s JOIN runs r ON CAST(timezone('UTC', s._loaded_at) AS DATE) = r.run
    WHERE r.mark IS NULL OR s.price_date > r.mark
)"""
    replay = runs + "\nSELECT * FROM replayed"
    gap = runs + f"""
SELECT {cols} FROM stg_prices EXCEPT ALL SELECT * FROM replayed"""
    return upsert, sync, mark, replay, gap


(KEYED_UPSERT_SQL, SCHEMA_SYNC_SQL, HIGH_WATER_MARK_SQL, REPLAYED_PRICES_SQL,
 INCREMENTAL_GAP_SQL) = _incremental_sql()


def _replayed_trades_sql():
    from tickerlake.operators.staging import STAGED_TRADES_CTE

    staged = STAGED_TRADES_CTE.replace(
        "WHEN action = 'SELL' THEN CAST(value AS DECIMAL(19,4)) END AS cash_impact",
        "WHEN action = 'SELL' THEN CAST(value AS DECIMAL(19,4)) END AS cash_impact, _loaded_at")
    cols = ("transaction_date, user_id, ticker, transaction_type, shares_traded, price_per_share, "
            "trade_value, cash_impact")
    return "WITH" + staged + f""",
runs AS (
    SELECT run, max(max_date) OVER (ORDER BY run ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
    FROM (SELECT CAST(timezone('UTC', _loaded_at) AS DATE) AS run, max(transaction_date) AS max_date
          FROM stg_trades GROUP BY 1)
)
SELECT {', '.join('s.' + c.strip() for c in cols.split(','))}
FROM stg_trades s JOIN runs r ON CAST(timezone('UTC', s._loaded_at) AS DATE) = r.run
WHERE r.mark IS NULL OR s.transaction_date > r.mark"""


REPLAYED_TRADES_SQL = _replayed_trades_sql()
