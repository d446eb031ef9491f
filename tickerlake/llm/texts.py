"""Helpers shared by the text operators: column functions over whole texts and word counts."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

LONG = T.LongType()


def struct(**fields: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in fields.items()])


def columns_of(rows: list[tuple], kind: T.StructType) -> pa.StructArray:
    """Rows as one Arrow struct column of the given Spark type."""
    types = [to_arrow_type(f.dataType) for f in kind.fields]
    values = list(zip(*rows, strict=True)) or [()] * len(types)
    return pa.StructArray.from_arrays(
        [pa.array(v, type=t) for v, t in zip(values, types, strict=True)], names=kind.names)


def per_text(start: Callable[[], Callable[[bytes | None], tuple]], kind: T.StructType) -> Callable[..., Column]:
    """A column function that maps each whole text (UTF-8 bytes, None for null) to a struct.

    ``start`` runs once per task and returns the function for one text, so that
    models are unpacked once. Nothing but the text column travels to Python.
    """
    @F.arrow_udf(kind)
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        one = start()
        for texts in batches:
            yield columns_of([one(t.as_buffer().to_pybytes() if t.is_valid else None)
                              for t in texts.cast(pa.large_binary())], kind)
    return run


def code_points(text: bytes, places: Iterable[int]) -> dict[int, int]:
    """Code points before each of some byte positions of a text, counted in one walk."""
    found, last, n = {}, 0, 0
    for at in sorted(set(places)):
        n += len(text[last:at].decode("utf-8", "replace"))
        found[at], last = n, at
    return found


def lower_words(text: bytes | None) -> list[bytes]:
    """Words of a text, A-Z in lower case; ``split`` on bytes cuts at ASCII white space only."""
    return text.lower().split() if text else []


#: Maps A-Z to lower case and every other ASCII sign but letters and digits to a blank.
_ALPHANUMERIC = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def plain_words(text: bytes | None) -> list[bytes]:
    """Runs of letters, digits and non-ASCII signs of a text, A-Z in lower case."""
    return text.translate(_ALPHANUMERIC).split() if text else []


def text_blocks(items: DataFrame, most_words: int) -> Iterator[list[tuple[object, list[bytes]]]]:
    """Distinct (item_id, words) of a table of short texts, in blocks of about ``most_words`` words.

    Only one block at a time is on the driver, so a block is safe to broadcast
    however many items there are. Items without a word are left out.
    """
    block, held = [], 0
    for item_id, text in items.select("item_id", "text").distinct().toLocalIterator():
        words = plain_words(text.encode("utf-8", "replace") if text else None)
        if words:
            if held and held + len(words) > most_words:
                yield block
                block, held = [], 0
            block.append((item_id, words))
            held += len(words)
    if block:
        yield block


#: A task hands on its counts when it holds this many distinct words, which bounds its memory.
FLUSH_WORDS = 400_000


def word_counts(docs: DataFrame, words_of: Callable[[bytes], list[bytes] | list[str]], group: Column | None = None) -> DataFrame:
    """How often each word occurs in ``docs.text``: (grp, word, n), summed within tasks before the shuffle."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, Counter] = {}

        def flush() -> Iterator[pa.RecordBatch]:
            for g, counts in held.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([g] * len(counts), pa.int32()), pa.array(list(counts), pa.binary()),
                     pa.array(list(counts.values()), pa.int64())], names=["grp", "word", "n"])
            held.clear()

        for batch in batches:
            for g, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.large_binary()), strict=True):
                if text.is_valid:
                    held.setdefault(g, Counter()).update(words_of(text.as_buffer().to_pybytes()))
                if sum(map(len, held.values())) > FLUSH_WORDS:
                    yield from flush()
        yield from flush()

    chosen = docs.select((F.lit(0) if group is None else group).cast("int").alias("grp"), "text")
    return (chosen.mapInArrow(count, "grp int, word binary, n long")
            .groupBy("grp", "word").agg(F.sum("n").alias("n")))
