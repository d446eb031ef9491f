"""Staging of the raw feeds: keep usable rows, rename, derive.

Both functions are stateless row maps, so the same code stages a batch table
and a stream. Staging never deduplicates, trims or case-folds: repeated rows,
restated bars and odd texts all pass through for the quality tests to see.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake import schemas


def stage_prices(raw: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Staged daily bars from raw price rows.

    Keeps rows with a date, a ticker and a close above 0. ``daily_range`` is
    high minus low; ``daily_return_pct`` is the intraday return
    ``(close - open) / open * 100`` rounded to 4 places, NULL when open is NULL
    or 0. All arithmetic is decimal, so the rounding is exact. Columns named
    in ``carry`` are passed through after the staged ones.
    """
    o, c = F.col("open"), F.col("close")
    # decimal(25,12) / decimal(10,2) is decimal(38,23): 23 places, far past 4.
    hundred = F.lit(100).cast(T.DecimalType(3, 0))
    ret = F.try_divide((c - o).cast(T.DecimalType(21, 12)) * hundred, F.when(o != 0, o))
    return raw.where(F.col("date").isNotNull() & F.col("ticker").isNotNull() & (c > 0)).select(
        F.col("date").cast("date").alias("price_date"),
        "ticker",
        F.col("open").alias("open_price"),
        F.col("high").alias("high_price"),
        F.col("low").alias("low_price"),
        c.alias("close_price"),
        "volume",
        (F.col("high") - F.col("low")).cast(T.DecimalType(12, 4)).alias("daily_range"),
        F.round(ret, 4).cast(schemas.STAGED_MONEY).alias("daily_return_pct"),
        *carry,
    )


def stage_trades(raw: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Staged trades from raw trade rows.

    Keeps rows with a date, user and ticker whose shares and price are above
    0. ``cash_impact`` is minus the value for exactly 'BUY', plus the value for
    exactly 'SELL', and NULL for any other action text. Columns named in
    ``carry`` are passed through after the staged ones.
    """
    action, value = F.col("action"), F.col("value").cast(schemas.STAGED_MONEY)
    keep = (F.col("date").isNotNull() & F.col("user_id").isNotNull() & F.col("ticker").isNotNull()
            & (F.col("shares") > 0) & (F.col("price") > 0))
    return raw.where(keep).select(
        F.col("date").cast("date").alias("transaction_date"),
        "user_id",
        "ticker",
        action.alias("transaction_type"),
        F.col("shares").alias("shares_traded"),
        F.col("price").cast(schemas.STAGED_MONEY).alias("price_per_share"),
        value.alias("trade_value"),
        F.when(action == "BUY", -value).when(action == "SELL", value).alias("cash_impact"),
        *carry,
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the loads and staging, over the feed tables
# registered as views under their own names. Later reference queries build on
# these common table expressions.

# The raw price table as the batch load writes it.
RAW_PRICES_CTE = """
raw_prices AS (
    SELECT date_trunc('second', date) AS date, ticker,
           TRY_CAST(round(open, 2) AS DECIMAL(10,2)) AS open,
           TRY_CAST(round(high, 2) AS DECIMAL(10,2)) AS high,
           TRY_CAST(round(low, 2) AS DECIMAL(10,2)) AS low,
           TRY_CAST(round(close, 2) AS DECIMAL(10,2)) AS close,
           volume, _loaded_at
    FROM price_bars
    WHERE ticker IS NULL OR length(ticker) <= 10
)"""

# The raw trade table as the batch load writes it.
RAW_TRADES_CTE = """
raw_trades AS (
    SELECT date_trunc('second', date) AS date, user_id, ticker,
           TRY_CAST(trunc(shares) AS BIGINT) AS shares,
           TRY_CAST(round(price, 2) AS DECIMAL(10,2)) AS price,
           action,
           TRY_CAST(round(value, 2) AS DECIMAL(15,2)) AS value,
           _loaded_at
    FROM trade_ledger
    WHERE (user_id IS NULL OR length(user_id) <= 20)
      AND (ticker IS NULL OR length(ticker) <= 10)
      AND (action IS NULL OR length(action) <= 10)
)"""

# Staged bars. The return is rounded half away from zero on integer cents:
# 100 * (close - open) / open at 4 places is round(10^6 * (c - o) / o) / 10^4.
STAGED_PRICES_CTE = RAW_PRICES_CTE + """,
stg_prices AS (
    SELECT CAST(date AS DATE) AS price_date, ticker,
           open AS open_price, high AS high_price, low AS low_price, close AS close_price,
           volume,
           CAST(high - low AS DECIMAL(12,4)) AS daily_range,
           CASE WHEN open IS NOT NULL AND open <> 0 THEN
               CAST(CAST(sign((close - open) * open) *
                    ((2 * abs(1000000 * CAST((close - open) * 100 AS HUGEINT)) + abs(CAST(open * 100 AS HUGEINT)))
                     // (2 * abs(CAST(open * 100 AS HUGEINT)))) AS DECIMAL(30,0))
                    * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(19,4))
           END AS daily_return_pct
    FROM raw_prices
    WHERE date IS NOT NULL AND ticker IS NOT NULL AND close > 0
)"""

STAGED_TRADES_CTE = RAW_TRADES_CTE + """,
stg_trades AS (
    SELECT CAST(date AS DATE) AS transaction_date, user_id, ticker,
           action AS transaction_type, shares AS shares_traded,
           CAST(price AS DECIMAL(19,4)) AS price_per_share,
           CAST(value AS DECIMAL(19,4)) AS trade_value,
           CASE WHEN action = 'BUY' THEN -CAST(value AS DECIMAL(19,4))
                WHEN action = 'SELL' THEN CAST(value AS DECIMAL(19,4)) END AS cash_impact
    FROM raw_trades
    WHERE date IS NOT NULL AND user_id IS NOT NULL AND ticker IS NOT NULL
      AND shares > 0 AND price > 0
)"""

STAGED_PRICES_SQL = "WITH" + STAGED_PRICES_CTE + "\nSELECT * FROM stg_prices"
STAGED_TRADES_SQL = "WITH" + STAGED_TRADES_CTE + "\nSELECT * FROM stg_trades"
LOADED_PRICES_SQL = "WITH" + RAW_PRICES_CTE + "\nSELECT * FROM raw_prices"
LOADED_TRADES_SQL = "WITH" + RAW_TRADES_CTE + "\nSELECT * FROM raw_trades"
