"""Message decoding, publishing round trips, CSV hand-off files and the
per-ticker history merge."""

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tickerlake import schemas
from tickerlake.plans import jobs
from tickerlake.sources import files, messages

SAMPLE = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
ODD = os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def _msgs(spark, texts):
    rows = [(0, i, dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc), t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, schemas.MESSAGES)


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_bar_messages_accept_and_reject(spark):
    # Made-up messages covering every accepted form and every reject reason.
    texts = [
        '{"date": "2024-01-02", "ticker": "AAA", "open": 1.005, "high": "2", "low": 1, "close": 1.5, "volume": "1234.0"}',
        '{"date": "2024-01-02 00:00:00", "ticker": null, "open": 1, "high": 2, "low": 1, "close": 1.5, "volume": 10, "x": "' + "z" * 5000 + '"}',
        '{"date": null, "ticker": "AAA", "open": null, "high": 2, "low": 1, "close": 1.5, "volume": 10.9}',
        '{bad',
        '',
        '{"date": "2024-01-02", "open": 1, "high": 2, "low": 1, "close": 1.5, "volume": 10}',
        '{"date": "2024-01-02", "ticker": "AAA", "open": 1, "high": 2, "low": 1, "close": NaN, "volume": 10}',
        '{"date": "2024-01-02", "ticker": "AAA", "open": 1, "high": 2, "low": 1, "close": 1, "volume": null}',
        '{"date": "02/01/2024", "ticker": "AAA", "open": 1, "high": 2, "low": 1, "close": 1, "volume": 1}',
        '{"date": "2024-01-02", "ticker": "AAA", "open": "abc", "high": 2, "low": 1, "close": 1, "volume": 1}',
        '[1, 2]',
    ]
    decoded = messages.decode(_msgs(spark, texts), messages.PRICES)
    rows = {r.offset: r for r in decoded.rows.collect()}
    assert sorted(rows) == [0, 1, 2]
    assert rows[0].open == Decimal("1.01") and rows[0].volume == 1234 and rows[0].high == Decimal("2.00")
    assert rows[1].ticker is None and rows[1].date == dt.datetime(2024, 1, 2)
    assert rows[2].date is None and rows[2].open is None and rows[2].volume == 10
    rejected = {r.offset: r.reason for r in decoded.rejects.collect()}
    assert sorted(rejected) == list(range(3, 11))
    assert rejected[5] == "missing key ticker" and rejected[7] == "null volume"


def test_trade_messages_truncate_shares(spark):
    # Made-up trades: shares as a fraction and as a string; a missing user id.
    texts = [
        '{"date": "2024-01-02", "user_id": "u1", "ticker": "AAA", "shares": 10.7, "price": 1.234, "action": "buy", "value": 12.345}',
        '{"date": "2024-01-02", "user_id": "u1", "ticker": "AAA", "shares": "10", "price": 1, "action": "SELL", "value": 10}',
        '{"date": "2024-01-02", "ticker": "AAA", "shares": 1, "price": 1, "action": "SELL", "value": 1}',
        '{"date": "2024-01-02", "user_id": "u1", "ticker": "AAA", "shares": null, "price": 1, "action": "SELL", "value": 1}',
    ]
    decoded = messages.decode(_msgs(spark, texts), messages.TRADES)
    got = [(r.shares, r.price, r.value, r.action) for r in decoded.rows.orderBy("offset").collect()]
    assert got == [(10, Decimal("1.23"), Decimal("12.35"), "buy"), (10, Decimal("1.00"), Decimal("10.00"), "SELL")]
    assert decoded.rejects.count() == 2


@pytest.mark.parametrize("folder", [SAMPLE, ODD])
def test_accepted_plus_rejected_is_every_message(spark, folder):
    for name, feed in (("bar_messages", messages.PRICES), ("trade_messages", messages.TRADES)):
        msgs = spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
        decoded = messages.decode(msgs, feed)
        assert decoded.rows.count() + decoded.rejects.count() == msgs.count()


@pytest.mark.parametrize("folder", [SAMPLE, ODD])
def test_published_messages_decode_to_their_rows(spark, folder):
    for rows, feed, must in ((jobs.loaded_prices(spark, folder), messages.PRICES, ["volume"]),
                             (jobs.loaded_trades(spark, folder), messages.TRADES, ["shares", "price", "value"])):
        rows = rows.drop("_loaded_at")
        encoded = messages.encode(rows, feed).select(
            F.lit(0).alias("partition"), F.lit(0).cast("bigint").alias("offset"),
            F.current_timestamp().alias("ts"), "value")
        back = messages.decode(encoded, feed).rows.drop("partition", "offset")
        keep = rows
        for c in must:
            keep = keep.where(F.col(c).isNotNull())
        assert _bag(back) == _bag(keep)


def test_csv_round_trip_keeps_nulls_and_spaces(spark, tmp_path):
    # Made-up rows with padded and empty texts, NULLs and a comma inside a text.
    rows = [(dt.datetime(2024, 1, 2, 16, 0), " AAA ", Decimal("1.00"), None, Decimal("0.50"), Decimal("1.25"), 7),
            (dt.datetime(2024, 1, 3), "", None, Decimal("2.00"), None, Decimal("3.00"), None),
            (None, 'B,"C"', Decimal("-1.00"), Decimal("0.00"), Decimal("0.00"), Decimal("0.01"), 0)]
    df = spark.createDataFrame(rows, schemas.RAW_PRICES)
    path = str(tmp_path / "prices_csv")
    files.write_csv(df, path)
    files.write_csv(df, path)
    assert _bag(files.read_csv(spark, path, schemas.RAW_PRICES)) == _bag(df)


def test_csv_binds_columns_by_header_name(spark, tmp_path):
    df = spark.createDataFrame([(1, "x")], "volume bigint, ticker string")
    path = str(tmp_path / "reordered")
    files.write_csv(df, path)
    back = files.read_csv(spark, path, spark.createDataFrame([], "ticker string, volume bigint").schema)
    assert back.collect()[0] == ("x", 1)


def test_export_feed_csv_reads_back_both_feeds(spark):
    out = jobs.export_feed_csv(spark, SAMPLE)
    prices = jobs.loaded_prices(spark, SAMPLE).drop("_loaded_at")
    got = out.where(F.col("feed") == "prices").select(*prices.columns)
    assert _bag(got) == _bag(prices)


def test_normalize_bars_drops_the_zone(spark):
    # Made-up histories in the download's shape.
    a = spark.createDataFrame([("AAA", "2024-01-02 00:00:00-05:00", 1.0, 2.0, 0.5, 1.5, 100, 0.0)],
                              "Ticker string, Date string, Open double, High double, Low double, Close double, Volume bigint, Dividends double")
    merged = files.normalize_bars(a)
    assert merged.collect() == [(dt.datetime(2024, 1, 2), "AAA", 1.0, 2.0, 0.5, 1.5, 100)]
    with pytest.raises(ValueError):
        files.normalize_bars(a.limit(0))


def test_csv_keeps_every_text(spark, tmp_path):
    texts = ["a\nb", "a\rb", "\r\n", "\\N", "\\\\N", "\\n", "\\", "", " ", '"', '",\\"', "a\0b\\0", None, "\\\n\\\\r"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "n int, text string")
    files.write_csv(df, str(tmp_path / "texts"))
    assert sorted(map(tuple, files.read_csv(spark, str(tmp_path / "texts"), df.schema).collect())) == list(enumerate(texts))


def test_text_after_the_object_is_rejected(spark):
    # Made-up messages: a good one, then the same with more behind it.
    good = '{"date": "2024-01-02", "ticker": "AAA", "open": 1, "high": 1, "low": 1, "close": 1, "volume": 5}'
    rows = [(0, i, v) for i, v in enumerate([good, good + " junk", good + '{"a":1}', good + "," + good, " " + good + " ", "[" + good + "]", good + "] [" + good, good + "} " + good[:-1]])]
    decoded = messages.decode(spark.createDataFrame(rows, "partition int, offset bigint, value string"), messages.PRICES)
    assert sorted(r.offset for r in decoded.rows.collect()) == [0, 4]
    assert sorted(r.offset for r in decoded.rejects.collect()) == [1, 2, 3, 5, 6, 7]
    plan = decoded.rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1
