"""One spelling per account, ticker and action in the trade feed, repeated deliveries counted, unusable rows apart."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.operators.staging import RAW_TRADES_CTE

TEXTS = ["user_id", "ticker", "action"]
TRADE = ["transaction_date", "user_id", "ticker", "action", "shares", "price", "value", "_loaded_at"]


def respelled(raw: DataFrame) -> DataFrame:
    """Loaded trades with trimmed texts in one case, ``is_repaired`` where that changed a text, and the
    ``reason`` why a row can't be used (NULL for usable rows; several reasons are joined).

    Only spaces at the ends and the case of A-Z change: account names become
    lower case, tickers and actions upper case.
    """
    lower, upper = (ascii_uppercase, ascii_lowercase), (ascii_lowercase, ascii_uppercase)
    clean = {c: F.translate(F.trim(c), *(lower if c == "user_id" else upper)) for c in TEXTS}
    changed = F.array_contains(F.array(*[~text.eqNullSafe(F.col(c)) for c, text in clean.items()]), True)
    rows = raw.select(F.col("date").cast("date").alias("transaction_date"), *[text.alias(c) for c, text in clean.items()],
                      "shares", "price", "value", "_loaded_at", changed.alias("is_repaired"))
    reasons = [F.when(F.col(c).isNull(), f"{c} is missing") for c in TRADE]
    reasons += [F.when(F.col(c) == "", f"{c} is empty") for c in TEXTS]
    reasons += [F.when(~F.col("action").isin("BUY", "SELL", ""), "action is neither BUY nor SELL")]
    reasons += [F.when(F.col(c) <= 0, f"{c} is not above 0") for c in ("shares", "price")]
    return rows.withColumn("reason", F.nullif(F.concat_ws("; ", *reasons), F.lit("")))


def clean_trades(rows: DataFrame) -> DataFrame:
    """Usable rows of :func:`respelled`, equal ones together.

    Without a trade id, copies and real repeats can't be told apart, so
    ``deliveries`` counts both; ``repaired`` says how many of them had a text
    changed.
    """
    return rows.where("reason IS NULL").groupBy(*TRADE).agg(
        F.count(F.lit(1)).alias("deliveries"), F.count_if("is_repaired").alias("repaired"))


def quarantined(rows: DataFrame) -> DataFrame:
    """Unusable rows of :func:`respelled`, each with its reason."""
    return rows.where("reason IS NOT NULL").select(*TRADE, "reason")


# Reference SQL (DuckDB).
CLEAN_TRADES_SQL = "WITH" + RAW_TRADES_CTE + f""",
spelled AS (
    SELECT CAST(date AS DATE) AS transaction_date,
           translate(trim(user_id, ' '), '{ascii_uppercase}', '{ascii_lowercase}') AS user_id,
           translate(trim(ticker, ' '), '{ascii_lowercase}', '{ascii_uppercase}') AS ticker,
           translate(trim(action, ' '), '{ascii_lowercase}', '{ascii_uppercase}') AS action,
           shares, price, value, _loaded_at, user_id AS old_user, ticker AS old_ticker, action AS old_action
    FROM raw_trades
)
SELECT transaction_date, user_id, ticker, action, shares, price, value, _loaded_at, count(*) AS deliveries,
       count(*) FILTER (WHERE user_id <> old_user OR ticker <> old_ticker OR action <> old_action) AS repaired
FROM spelled
WHERE transaction_date IS NOT NULL AND user_id <> '' AND ticker <> '' AND action IN ('BUY', 'SELL')
  AND shares > 0 AND price > 0 AND value IS NOT NULL AND _loaded_at IS NOT NULL
GROUP BY ALL"""
