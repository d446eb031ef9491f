"""Declared schemas of the feeds, the raw tables and the staged tables.

Every reader binds columns by name against one of these schemas; nothing is
inferred.
"""

from pyspark.sql import types as T

PRICE_COLUMNS = ["date", "ticker", "open", "high", "low", "close", "volume"]
TRADE_COLUMNS = ["date", "user_id", "ticker", "shares", "price", "action", "value"]

# Nightly bar file as landed: one row per file line.
PRICE_FEED = T.StructType([
    T.StructField("date", T.TimestampNTZType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("_loaded_at", T.TimestampType()),
])

# Nightly trade file as landed.
TRADE_FEED = T.StructType([
    T.StructField("date", T.TimestampNTZType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("shares", T.DoubleType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("action", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("_loaded_at", T.TimestampType()),
])

# One delivered message of either topic.
MESSAGES = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

WATCHLIST = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("company", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("added_on", T.DateType()),
])

PRICE_DECIMAL = T.DecimalType(10, 2)
VALUE_DECIMAL = T.DecimalType(15, 2)
STAGED_MONEY = T.DecimalType(19, 4)
RUNNING_MONEY = T.DecimalType(38, 4)

# Raw price table (batch load and stream ingest share the value columns).
RAW_PRICES = T.StructType([
    T.StructField("date", T.TimestampNTZType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("open", PRICE_DECIMAL),
    T.StructField("high", PRICE_DECIMAL),
    T.StructField("low", PRICE_DECIMAL),
    T.StructField("close", PRICE_DECIMAL),
    T.StructField("volume", T.LongType()),
])

RAW_TRADES = T.StructType([
    T.StructField("date", T.TimestampNTZType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("shares", T.LongType()),
    T.StructField("price", PRICE_DECIMAL),
    T.StructField("action", T.StringType()),
    T.StructField("value", VALUE_DECIMAL),
])

STAGED_PRICES = T.StructType([
    T.StructField("price_date", T.DateType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("open_price", PRICE_DECIMAL),
    T.StructField("high_price", PRICE_DECIMAL),
    T.StructField("low_price", PRICE_DECIMAL),
    T.StructField("close_price", PRICE_DECIMAL),
    T.StructField("volume", T.LongType()),
    T.StructField("daily_range", T.DecimalType(12, 4)),
    T.StructField("daily_return_pct", STAGED_MONEY),
])

STAGED_TRADES = T.StructType([
    T.StructField("transaction_date", T.DateType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("transaction_type", T.StringType()),
    T.StructField("shares_traded", T.LongType()),
    T.StructField("price_per_share", STAGED_MONEY),
    T.StructField("trade_value", STAGED_MONEY),
    T.StructField("cash_impact", STAGED_MONEY),
])

# Merge keys of the staged tables.
PRICE_KEYS = ["price_date", "ticker"]
TRADE_KEYS = ["transaction_date", "user_id", "ticker", "transaction_type"]


def with_audit(schema: T.StructType, name: str, dtype: T.DataType) -> T.StructType:
    """Return ``schema`` with one audit column appended."""
    return T.StructType(list(schema.fields) + [T.StructField(name, dtype)])
