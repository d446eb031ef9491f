"""Incremental staging: runs applied one by one against stored tables, and
the one-pass replay of every run, on made-up bars."""

import datetime as dt
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from tickerlake import schemas
from tickerlake.operators import incremental
from tickerlake.operators.staging import stage_prices

# Made-up bars: (day, ticker, close, load day). The 01-03 copy loaded on 01-08
# is late; the 01-05 bar loaded on 01-09 restates a close.
BARS = [
    ("2024-01-02", "AAPL", "100.00", "2024-01-03"),
    ("2024-01-02", "MSFT", "200.00", "2024-01-03"),
    ("2024-01-03", "AAPL", "110.00", "2024-01-04"),
    ("2024-01-03", "MSFT", "210.00", "2024-01-04"),
    ("2024-01-04", "AAPL", "137.50", "2024-01-05"),
    ("2024-01-05", "AAPL", "110.00", "2024-01-06"),
    ("2024-02-01", "AAPL", "120.00", "2024-02-02"),
    ("2024-01-03", "NVDA", "50.00", "2024-01-08"),
    ("2024-01-05", "AAPL", "111.00", "2024-01-09"),
]


def _raw(spark, rows):
    data = [(dt.datetime.fromisoformat(d), t, Decimal(c), Decimal(c), Decimal(c), Decimal(c), 1,
             dt.datetime.fromisoformat(loaded + " 02:00:00").replace(tzinfo=dt.timezone.utc))
            for d, t, c, loaded in rows]
    return spark.createDataFrame(data, schemas.with_audit(schemas.RAW_PRICES, "_loaded_at",
                                                          schemas.PRICE_FEED["_loaded_at"].dataType))


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_runs_one_by_one_equal_the_replay(spark, tmp_path):
    raw = _raw(spark, BARS).withColumn("_run", incremental.utc_day(F.col("_loaded_at")))
    path = str(tmp_path / "stg")
    for (day,) in raw.select("_run").distinct().orderBy("_run").collect():
        batch = stage_prices(raw.where(F.col("_run") == day).drop("_run", "_loaded_at"))
        incremental.run_incremental(spark, path, batch, schemas.PRICE_KEYS, "price_date")
    stored = incremental.read_staged(spark, path, schemas.STAGED_PRICES)
    replay = incremental.replay_runs(stage_prices(raw.drop("_loaded_at"), carry=("_run",)), "_run", "price_date")
    assert _bag(stored) == _bag(replay)
    # The late 01-03 bar and the restated 01-05 bar are lost until a full refresh.
    full = stage_prices(raw)
    runs = stage_prices(raw.drop("_loaded_at"), carry=("_run",))
    gap = incremental.incremental_gap(runs, "_run", "price_date")
    assert sorted((r.ticker, str(r.price_date)) for r in gap.collect()) == [("AAPL", "2024-01-05"),
                                                                         ("NVDA", "2024-01-03")]
    assert gap.count() == full.count() - stored.count()


def test_full_refresh_and_empty_target(spark, tmp_path):
    staged = stage_prices(_raw(spark, BARS))
    path = str(tmp_path / "stg")
    incremental.run_incremental(spark, path, staged.limit(0), schemas.PRICE_KEYS, "price_date")
    incremental.run_incremental(spark, path, staged, schemas.PRICE_KEYS, "price_date")
    assert incremental.read_staged(spark, path, schemas.STAGED_PRICES).count() == len(BARS)
    incremental.run_incremental(spark, path, staged, schemas.PRICE_KEYS, "price_date", full_refresh=True)
    assert _bag(incremental.read_staged(spark, path, schemas.STAGED_PRICES)) == _bag(staged)


def test_high_water_mark_keeps_only_newer_days(spark):
    raw = _raw(spark, BARS)
    target = stage_prices(raw.where(F.col("date") < F.lit("2024-01-04").cast("timestamp_ntz")))
    fresh = incremental.high_water_mark(raw, target, "date", "price_date")
    assert sorted({str(r.date.date()) for r in fresh.collect()}) == ["2024-01-04", "2024-01-05", "2024-02-01"]
    assert incremental.high_water_mark(raw, target.limit(0), "date", "price_date").count() == len(BARS)


def test_keyed_upsert_replaces_and_inserts(spark, tmp_path):
    staged = stage_prices(_raw(spark, BARS[:6]))
    updates = stage_prices(_raw(spark, [("2024-01-05", "AAPL", "99.00", "2024-01-09"),
                                        ("2024-01-08", "AAPL", "98.00", "2024-01-09")]))
    merged = incremental.keyed_upsert(staged, updates, schemas.PRICE_KEYS)
    closes = {(str(r.price_date), r.ticker): r.close_price for r in merged.collect()}
    assert len(closes) == 7 and merged.count() == 7
    assert closes[("2024-01-05", "AAPL")] == Decimal("99.00")
    assert _bag(incremental.keyed_upsert(merged, updates, schemas.PRICE_KEYS)) == _bag(merged)
    # The stored table rewrites only the touched month; February stays as it was.
    path = str(tmp_path / "stg")
    incremental.write_staged(stage_prices(_raw(spark, BARS[:7])), path, "price_date")
    incremental.upsert_table(spark, path, updates, schemas.PRICE_KEYS, "price_date")
    stored = incremental.read_staged(spark, path, schemas.STAGED_PRICES)
    assert stored.count() == 8
    assert stored.where(F.col("price_date") == F.lit("2024-02-01").cast("date")).count() == 1


def test_schema_sync_follows_added_and_removed_columns(spark, tmp_path):
    staged = stage_prices(_raw(spark, BARS[:6]))
    target = staged.drop("daily_range")
    batch = stage_prices(_raw(spark, [("2024-01-08", "AAPL", "98.00", "2024-01-09")])).drop("volume")
    merged = incremental.schema_sync(target, batch, schemas.PRICE_KEYS)
    assert merged.columns == batch.columns
    assert merged.where(F.col("daily_range").isNull()).count() == 6
    # A stored table follows the new column set on the next run.
    path = str(tmp_path / "stg")
    incremental.write_staged(target, path, "price_date")
    incremental.run_incremental(spark, path, batch, schemas.PRICE_KEYS, "price_date")
    stored = spark.read.parquet(path).drop(incremental.MONTH)
    assert sorted(stored.columns) == sorted(batch.columns)
    assert stored.count() == 7


def test_a_stored_table_follows_a_changed_type(spark, tmp_path):
    path = str(tmp_path / "stg")
    incremental.run_incremental(spark, path, stage_prices(_raw(spark, BARS)), schemas.PRICE_KEYS, "price_date")
    batch = stage_prices(_raw(spark, [("2024-02-08", "AAPL", "98.00", "2024-02-09")]))
    batch = batch.withColumn("close_price", F.col("close_price").cast("decimal(18,4)"))
    incremental.run_incremental(spark, path, batch, schemas.PRICE_KEYS, "price_date")
    stored = spark.read.parquet(path)
    assert dict(stored.dtypes)["close_price"] == "decimal(18,4)"
    assert sum(r.close_price for r in stored.collect()) == sum(Decimal(b[2]) for b in BARS) + 98
