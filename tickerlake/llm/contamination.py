"""Benchmark items that stand word for word in training documents.

Every batch of documents becomes a suffix array: the places of its words,
ordered by the words that follow. The start of each window of a benchmark item
is looked up there by binary search, one word after the other, which gives all
places where the window occurs. Each match is then followed to its end, so it
is reported once and in full length.

Words that no item holds can't be part of a match. They break a text into
stretches, and only stretches long enough for a window are sorted.

Defined cases: a null or empty text has no words and no matches; items without
words match nothing; rows that repeat an item_id are one item with several
texts, and items without an id share the empty name.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.llm.texts import LONG, plain_words, struct, text_blocks
from tickerlake.session import materialize

WINDOW = 10  # consecutive words that make a match; a shorter item must occur whole
BLOCK_WORDS = 1_000_000  # words of benchmark items searched for at once
PAIRS_AT_ONCE = 2_000_000
MATCH = struct(start=LONG, end=LONG, item=T.StringType(), item_start=LONG)


class Probes:
    """The windows of a block of items, as word numbers."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int) -> None:
        self.names = [name for name, _ in items]
        self.words: dict[bytes, int] = {}
        text, at, width, item, begin = [-1], [], [], [], []
        for i, (_, words) in enumerate(items):
            wide = min(window, len(words))
            starts = range(len(text), len(text) + len(words) - wide + 1)
            begin.append(len(text))
            at += starts
            width += [wide] * len(starts)
            item += [i] * len(starts)
            text += [self.words.setdefault(w, len(self.words) + 1) for w in words]
            text.append(-1)
        self.text, self.at, self.width, self.item, self.begin = map(np.array, (text, at, width, item, begin))


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """All places of ``words``, ordered by at least ``depth`` words from there on."""
    rank, order, sorted_by = words.astype(np.int64), np.argsort(words, kind="stable"), 1
    while sorted_by < depth:
        after = np.zeros(len(rank), np.int64)
        after[:-sorted_by] = rank[sorted_by:]
        key = rank << 32 | after
        order = np.argsort(key)
        ordered = key[order]
        rank[order] = np.cumsum(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        sorted_by *= 2
    return order


def occurrences(words: np.ndarray, order: np.ndarray, probes: Probes) -> tuple[np.ndarray, np.ndarray]:
    """The part of the suffix array that begins with each window: from, to."""
    def first(low: np.ndarray, high: np.ndarray, least: np.ndarray, step: int) -> np.ndarray:
        low, high = low.copy(), high.copy()
        while (open_ := low < high).any():
            middle = (low + high) >> 1
            below = words[np.minimum(order[np.minimum(middle, len(order) - 1)] + step, len(words) - 1)] < least
            low = np.where(open_ & below, middle + 1, low)
            high = np.where(open_ & ~below, middle, high)
        return low

    low, high = np.zeros(len(probes.at), np.int64), np.full(len(probes.at), len(order))
    for step in range(int(probes.width.max())):
        live = np.flatnonzero((probes.width > step) & (low < high))
        word = probes.text[probes.at[live] + step]
        start = first(low[live], high[live], word, step)
        high[live] = first(start, high[live], word + 1, step)
        low[live] = start
    return low, high


def find_matches(texts: list[np.ndarray], probes: Probes) -> tuple[np.ndarray, ...]:
    """Longest verbatim matches as arrays: text, first word, word after the last, item, first word in the item.

    ``texts`` hold the numbers of their words among the probes' words, 0 for others.
    """
    joined = np.concatenate([part for t in texts for part in (t, [0])] + [[0]]).astype(np.int32)
    begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
    edges = np.flatnonzero(np.diff(np.concatenate([[False], joined > 0, [False]])))
    starts, ends = edges[::2], edges[1::2]
    long_enough = ends - starts >= probes.width.min()
    starts, ends = starts[long_enough], ends[long_enough]
    empty = (np.empty(0, np.int64),) * 5
    if not len(starts):
        return empty
    sizes = ends - starts + 1  # each stretch keeps the foreign word that ends it
    place = np.concatenate([[-1], np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum()), [-1]])
    words = np.where(place < 0, 0, joined[place])
    order = suffix_array(words, int(probes.width.max()))
    low, high = occurrences(words, order, probes)
    hit = np.flatnonzero(high > low)
    counts = (high - low)[hit]
    found = [empty]
    part = np.cumsum(counts) // PAIRS_AT_ONCE
    for some in np.split(np.arange(len(hit)), np.flatnonzero(np.diff(part)) + 1):
        n = counts[some]
        probe = np.repeat(hit[some], n)
        at = order[np.repeat(low[hit[some]] - np.cumsum(n) + n, n) + np.arange(n.sum())]
        new = words[at - 1] != probes.text[probes.at[probe] - 1]  # else the match began earlier
        probe, at = probe[new], at[new]
        length = probes.width[probe]
        longer = np.arange(len(at))
        while len(longer):
            longer = longer[words[at[longer] + length[longer]] == probes.text[probes.at[probe[longer]] + length[longer]]]
            length[longer] += 1
        text = np.searchsorted(begins, place[at], "right") - 1
        start = place[at] - begins[text]
        item = probes.item[probe]
        found.append((text, start, start + length, item, probes.at[probe] - probes.begin[item]))
    return tuple(np.concatenate(column) for column in zip(*found, strict=True))


def _matches(items: list[tuple[object, list[bytes]]], window: int, text: Column) -> Column:
    """Word count and matches of a text column with one block of items."""
    probes = Probes([("" if name is None else str(name), words) for name, words in items], window)

    @F.arrow_udf(struct(n_words=LONG, matches=T.ArrayType(MATCH)))
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        number = probes.words.get
        names = pa.array(probes.names, pa.string())
        for batch in batches:
            texts = []
            for t in batch.cast(pa.large_binary()):
                words = plain_words(t.as_buffer().to_pybytes() if t.is_valid else None)
                texts.append(np.fromiter(map(number, words, repeat(0)), np.int32, len(words)))
            doc, start, end, item, item_start = find_matches(texts, probes)
            order = np.lexsort((item, start, doc))
            rows = pa.StructArray.from_arrays(
                [pa.array(start[order]), pa.array(end[order]), names.take(pa.array(item[order])), pa.array(item_start[order])],
                names=MATCH.names)
            offsets = np.searchsorted(doc[order], np.arange(len(texts) + 1)).astype(np.int32)
            yield pa.StructArray.from_arrays(
                [pa.array(list(map(len, texts)), pa.int64()), pa.ListArray.from_arrays(offsets, rows)], names=["n_words", "matches"])
    return run(text)


def verbatim_matches(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with ``n_words`` and ``matches``: every stretch of words shared with an item (item_id, text).

    A match has its first word, the word after its last, the item's id as text
    and its first word there, all counted from 0. If the items are too many for
    one search, the matches of each block are written down before the next.
    """
    found = None
    for block in text_blocks(items, BLOCK_WORDS):
        here = _matches(block, window, F.col("text"))
        if found is None:
            found = docs.withColumn("_found", here)
        else:
            earlier = F.col("_earlier.matches")
            found = (materialize(found).withColumnRenamed("_found", "_earlier").withColumn("_here", here)
                     .withColumn("_found", F.struct("_here.n_words", F.concat(earlier, "_here.matches").alias("matches")))
                     .drop("_here", "_earlier"))
    if found is None:
        found = docs.withColumn("_found", _matches([("", [b""])], window, F.col("text")))
    kept = [c for c in docs.columns if c not in ("n_words", "matches")]
    return found.select(*kept, "_found.n_words", "_found.matches")


def words_covered(matches: Column) -> Column:
    """Number of words that lie in at least one match."""
    zero = F.lit(0).cast("long")
    return F.aggregate(
        F.array_sort(matches), F.struct(zero.alias("upto"), zero.alias("n")),
        lambda done, m: F.struct(
            F.greatest(done["upto"], m["end"]).alias("upto"),
            (done["n"] + F.greatest(zero, m["end"] - F.greatest(done["upto"], m["start"]))).alias("n")),
        lambda done: done["n"])


def contamination_report(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per document: its words, those in matches, and the items found, as a number and a digest of their ids."""
    names = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item"])))
    found = verbatim_matches(docs.select("doc_id", "text"), items)
    hit = found.select("doc_id", "n_words", words_covered(F.col("matches")).alias("n_hit"), names.alias("items"))
    return hit.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                      F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                      (F.col("n_hit") > 0).alias("contaminated"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Documents that share no window with any item, with their columns as they were."""
    bare = docs.select(F.struct(*docs.columns).alias("doc"), "text")
    return verbatim_matches(bare, items).where(F.size("matches") == 0).select("doc.*")
