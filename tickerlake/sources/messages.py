"""Message codecs for the two topics: decode with rejects, and publish.

Each message is one unkeyed UTF-8 JSON object per row. Decoding accepts what
the consumer accepts - numbers sent as JSON numbers or as strings holding a
number, ``int``-style truncation for counts - and sends everything that would
have stopped the consumer (broken text, a missing key, a forbidden null, a
value that is not a number, a malformed date) to a reject output instead.

Both directions are plain column expressions, so the same code serves a
batch DataFrame and a stream.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A date is 'YYYY-MM-DD' with an optional ' HH:MM:SS' time of day.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"
EXACT = T.DecimalType(38, 18)


@dataclass(frozen=True)
class Feed:
    """Layout of one topic's messages and of the raw rows they decode to."""

    name: str
    keys: tuple[str, ...]
    not_null: tuple[str, ...]
    texts: tuple[str, ...]
    counts: tuple[str, ...]
    money: tuple[tuple[str, int, int], ...]


PRICES = Feed(
    name="prices",
    keys=("date", "ticker", "open", "high", "low", "close", "volume"),
    not_null=("volume",),
    texts=("ticker",),
    counts=("volume",),
    money=(("open", 10, 2), ("high", 10, 2), ("low", 10, 2), ("close", 10, 2)),
)

TRADES = Feed(
    name="trades",
    keys=("date", "user_id", "ticker", "shares", "price", "action", "value"),
    not_null=("shares", "price", "value"),
    texts=("user_id", "ticker", "action"),
    counts=("shares",),
    money=(("price", 10, 2), ("value", 15, 2)),
)

@dataclass
class Decoded:
    rows: DataFrame
    rejects: DataFrame
    accepted: DataFrame


def _typed_columns(feed: Feed, parsed: Column) -> dict[str, Column]:
    out: dict[str, Column] = {}
    for k in feed.keys:
        raw = parsed[k]
        if k == "date":
            out[k] = F.when(raw.rlike(DATE_PATTERN), raw.try_cast(T.TimestampNTZType()))
        elif k in feed.texts:
            out[k] = raw
        elif k in feed.counts:
            out[k] = raw.try_cast(EXACT).try_cast(T.LongType())
        else:
            p, s = next((p, s) for name, p, s in feed.money if name == k)
            out[k] = F.round(raw.try_cast(EXACT), s).try_cast(T.DecimalType(p, s))
    return out


def _reason(feed: Feed, keys: Column, parsed: Column, typed: dict[str, Column]) -> Column:
    """First reason a message must be rejected, or NULL when it is accepted."""
    reason = F.when(keys.isNull(), F.lit("not a JSON object"))
    for k in feed.keys:
        reason = reason.when(~F.array_contains(keys, k), F.lit(f"missing key {k}"))
    for k in feed.not_null:
        reason = reason.when(parsed[k].isNull(), F.lit(f"null {k}"))
    for k in feed.keys:
        if k in feed.texts:
            continue
        bad = parsed[k].isNotNull() & typed[k].isNull()
        what = "malformed date" if k == "date" else f"{k} is not a number that fits"
        reason = reason.when(bad, F.lit(what))
    return reason


def decode(messages: DataFrame, feed: Feed) -> Decoded:
    """Typed raw rows for accepted messages; ``(feed, partition, offset,
    value, reason)`` for rejected ones; ``accepted`` has the accepted messages
    as they were sent. Re-sent copies stay separate rows."""
    schema = T.StructType([T.StructField(k, T.StringType()) for k in feed.keys])
    text = F.col("_text")
    # Parsed in a generator, so that no later filter is moved below the parse and repeats it. Only a text with
    # nothing after its object is one value both in a list and in an object.
    one = ((F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1)
           & (F.size(F.json_object_keys(F.concat(F.lit('{"value":'), text, F.lit("}")))) == 1))
    parsed = F.struct(F.when(one, F.json_object_keys(text)).alias("_keys"), F.from_json(text, schema).alias("_m"))
    place = [c for c in ("partition", "offset", "ts") if c in messages.columns]
    staged = messages.select(*place, F.col("value").alias("_text")).select(*place, "_text", F.inline(F.array(parsed)))
    typed = _typed_columns(feed, F.col("_m"))
    reason = _reason(feed, F.col("_keys"), F.col("_m"), typed)
    out = staged.select(*place, "_text", *[c.alias(k) for k, c in typed.items()],
                        reason.alias("_reason"))
    rows = out.where(F.col("_reason").isNull()).select("partition", "offset", *feed.keys)
    rejects = out.where(F.col("_reason").isNotNull()).select(
        F.lit(feed.name).alias("feed"), "partition", "offset", F.col("_text").alias("value"),
        F.col("_reason").alias("reason"))
    accepted = out.where(F.col("_reason").isNull()).select(*place, F.col("_text").alias("value"))
    return Decoded(rows, rejects, accepted)


def encode(rows: DataFrame, feed: Feed) -> DataFrame:
    """One JSON object per row with exactly the feed's keys; NULL cells are
    written as ``null`` and the date as 'YYYY-MM-DD HH:MM:SS'."""
    fields = [F.date_format("date", "yyyy-MM-dd HH:mm:ss").alias("date")]
    fields += [F.col(k) for k in feed.keys if k != "date"]
    value = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return rows.select(F.lit(feed.name).alias("feed"), value.alias("value"))


# Producer settings for the topics: wait for every replica, retry three times.
KAFKA_PRODUCER_DEFAULTS = {"kafka.acks": "all", "kafka.retries": "3"}


def write_messages(messages: DataFrame, sink: str, kafka: dict | None = None, topic: str | None = None) -> None:
    """Send messages to a Kafka topic (when ``kafka`` options are given) or
    write them as lines of text to the folder ``sink``, replacing it.
    Messages are unkeyed."""
    if kafka:
        options = {**KAFKA_PRODUCER_DEFAULTS, **kafka}
        (messages.select(F.col("value").cast("binary").alias("value"))
         .write.format("kafka").options(**options).option("topic", topic).save())
    else:
        messages.select("value").write.mode("overwrite").text(sink)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for decoding, over the message tables registered as
# views under their own names. DuckDB's JSON reader accepts bare NaN and
# Infinity tokens, so those are recognised in the text and rejected.

_BARE_NON_NUMBER = r"[:\[,]\s*-?(NaN|Infinity)\s*[,}\]]"


def _decode_sql(feed: Feed, table: str, prefix: str) -> tuple[str, str]:
    """(CTEs ending in ``<prefix>_decoded`` with ``_reason``, reject query) for one feed."""
    # Every JSON call is guarded by json_valid inside a CASE, so no reordering
    # of filters by the SQL optimizer can apply it to malformed text.
    fields = ", ".join(f"CASE WHEN json_valid(_text) THEN json_extract_string(_text, '$.{k}') END AS t_{k}"
                       for k in feed.keys)
    typed = []
    for k in feed.keys:
        t = f"t_{k}"
        if k == "date":
            typed.append(f"CASE WHEN regexp_full_match({t}, '{DATE_PATTERN[1:-1]}') "
                         f"THEN TRY_CAST({t} AS TIMESTAMP) END AS {k}")
        elif k in feed.texts:
            typed.append(f"{t} AS {k}")
        elif k in feed.counts:
            typed.append(f"TRY_CAST(trunc(TRY_CAST({t} AS DECIMAL(38,18))) AS BIGINT) AS {k}")
        else:
            p, s = next((p, s) for name, p, s in feed.money if name == k)
            typed.append(f"TRY_CAST(round(TRY_CAST({t} AS DECIMAL(38,18)), {s}) AS DECIMAL({p},{s})) AS {k}")
    reasons = ["WHEN NOT ok THEN 'not a JSON object'"]
    reasons += [f"WHEN NOT list_contains(keys, '{k}') THEN 'missing key {k}'" for k in feed.keys]
    reasons += [f"WHEN t_{k} IS NULL THEN 'null {k}'" for k in feed.not_null]
    for k in feed.keys:
        if k in feed.texts:
            continue
        what = "malformed date" if k == "date" else f"{k} is not a number that fits"
        reasons.append(f"WHEN t_{k} IS NOT NULL AND {k} IS NULL THEN '{what}'")
    cte = f"""
{prefix}_checked AS (
    SELECT partition, "offset", value AS _text,
           coalesce(json_valid(value), false) AND NOT regexp_matches(value, '{_BARE_NON_NUMBER}') AS ok
    FROM {table}
),
{prefix}_objects AS (
    SELECT partition, "offset", _text, CASE WHEN json_valid(_text) THEN json_keys(_text) END AS keys, {fields}
    FROM {prefix}_checked WHERE ok AND CASE WHEN json_valid(_text) THEN json_type(_text) END = 'OBJECT'
),
{prefix}_parsed AS (
    SELECT c.partition, c."offset", c._text, c.ok AND o.keys IS NOT NULL AS ok, o.* EXCLUDE (partition, "offset", _text)
    FROM {prefix}_checked c LEFT JOIN {prefix}_objects o ON c.partition = o.partition AND c."offset" = o."offset"
),
{prefix}_typed AS (SELECT *, {', '.join(typed)} FROM {prefix}_parsed),
{prefix}_decoded AS (SELECT *, CASE {' '.join(reasons)} END AS _reason FROM {prefix}_typed)"""
    rejects = f"SELECT '{feed.name}' AS feed, partition, \"offset\", _text AS value, _reason AS reason FROM {prefix}_decoded WHERE _reason IS NOT NULL"
    return cte, rejects


BAR_DECODE_CTE, _BAR_REJECTS = _decode_sql(PRICES, "bar_messages", "bar")
TRADE_DECODE_CTE, _TRADE_REJECTS = _decode_sql(TRADES, "trade_messages", "trade")

DECODED_BARS_SQL = ("WITH" + BAR_DECODE_CTE + "\nSELECT partition, \"offset\", " + ", ".join(PRICES.keys)
                    + " FROM bar_decoded WHERE _reason IS NULL")
DECODED_TRADES_SQL = ("WITH" + TRADE_DECODE_CTE + "\nSELECT partition, \"offset\", " + ", ".join(TRADES.keys)
                      + " FROM trade_decoded WHERE _reason IS NULL")
MESSAGE_REJECTS_SQL = ("WITH" + BAR_DECODE_CTE + "," + TRADE_DECODE_CTE + "\n" + _BAR_REJECTS
                       + "\nUNION ALL\n" + _TRADE_REJECTS)
