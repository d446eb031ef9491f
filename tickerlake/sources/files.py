"""Headed CSV hand-off files and the per-ticker history merge.

CSV is the hand-off format between steps: written with a header and no row
index, replacing the previous files, and read back binding columns by header
name (never by position) before casting to the declared types. Every text
survives the round trip: a backslash is written twice, line breaks as a
backslash and a letter, so each row stays on one line, and NULL as a backslash
and N.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss"
_CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_TEXT,
    "escape": '"',
    # NULL is written as \N so that an empty text survives as an empty text.
    "nullValue": "\\N",
}


#: Signs that would break a line or pass for an escape, and how they are written.
_ESCAPES = (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r"), ("\0", "\\0"))


def _escaped(text: Column) -> Column:
    for sign, written in _ESCAPES:
        text = F.replace(text, F.lit(sign), F.lit(written))
    return text


def _plain(text: Column) -> Column:
    """Undo :func:`_escaped`; a double backslash is set aside first, as a sign that no escaped text holds."""
    text = F.replace(text, F.lit("\\\\"), F.lit("\0"))
    for sign, written in _ESCAPES[1:3]:
        text = F.replace(text, F.lit(written), F.lit(sign))
    parts = F.transform(F.split(text, "\\x00", -1), lambda part: F.replace(part, F.lit("\\0"), F.lit("\0")))
    return F.array_join(parts, "\\")


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a headed CSV folder at ``path``, replacing it."""
    texts = {f.name: _escaped(F.col(f.name)) for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    df.withColumns(texts).write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV folder, binding columns by header name.

    Every field is read as text, then cast to ``schema``; a missing file is an
    error. Columns are matched by the names in the header, so files with the
    same columns in another order read the same.
    """
    text = spark.read.options(**_CSV_OPTIONS).option("inferSchema", "false").csv(path)
    missing = [f.name for f in schema.fields if f.name not in text.columns]
    if missing:
        raise ValueError(f"CSV at {path} lacks columns {missing}")
    return text.select(*[(_plain(F.col(f.name)) if isinstance(f.dataType, T.StringType) else F.col(f.name).cast(f.dataType))
                         .alias(f.name) for f in schema.fields])


def normalize_bars(histories: DataFrame) -> DataFrame:
    """Merge price histories of any number of tickers into one bar feed.

    ``histories`` holds the downloaded rows of all tickers, with the download's
    capitalised columns (``Date``, ``Open``, ``High``, ``Low``, ``Close``,
    ``Volume``, and possibly others) and the ``Ticker`` each row was fetched
    for. The merge keeps those seven, lower-cases their names and drops the
    zone from ``Date`` while keeping the wall-clock time (the text
    ``2024-01-02 00:00:00-05:00`` becomes ``2024-01-02 00:00:00``). No rows at
    all is an error. Rows are ordered by date.
    """
    if histories.isEmpty():
        raise ValueError("no price history to merge")
    date = F.col("Date")
    if isinstance(histories.schema["Date"].dataType, T.StringType):
        wall = F.substring(date, 1, 19).try_cast(T.TimestampNTZType())
    else:
        wall = F.to_timestamp_ntz(F.date_format(date, TIMESTAMP_TEXT))
    numbers = [F.col(c).cast("double").alias(c.lower()) for c in ("Open", "High", "Low", "Close")]
    return histories.select(wall.alias("date"), F.col("Ticker").alias("ticker"), *numbers,
                            F.col("Volume").cast("bigint").alias("volume")).orderBy("date", "ticker")


def _exported_feeds_sql() -> str:
    from tickerlake.operators.staging import RAW_PRICES_CTE, RAW_TRADES_CTE

    return "WITH" + RAW_PRICES_CTE + "," + RAW_TRADES_CTE + """
SELECT 'prices' AS feed, date, ticker, open, high, low, close, volume,
       CAST(NULL AS VARCHAR) AS user_id, CAST(NULL AS BIGINT) AS shares, CAST(NULL AS DECIMAL(10,2)) AS price,
       CAST(NULL AS VARCHAR) AS action, CAST(NULL AS DECIMAL(15,2)) AS value
FROM raw_prices
UNION ALL
SELECT 'trades', date, ticker, NULL, NULL, NULL, NULL, NULL, user_id, shares, price, action, value
FROM raw_trades"""


# Both conformed feeds in the shape of the CSV hand-off read back.
EXPORTED_FEEDS_SQL = _exported_feeds_sql()
