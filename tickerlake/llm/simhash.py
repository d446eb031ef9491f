"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has a bit for each position that is set in more than half of the
hashes of a text's word shingles. Fingerprints that differ in at most two bits
are linked, and linked documents form a group.

Finding the links: cut 64 bits into three blocks, and the rest of each into
three again. Two fingerprints with at most two different bits agree on one of
the blocks and then on one of its parts, so they meet in one of nine tables
dealt out by those bits (a fixed cost of nine short rows per distinct
fingerprint, and no table row is common to many unlike fingerprints). There,
fingerprints are sorted by Gray rank, which puts those that share bits side by
side. A hierarchical index keeps, for each run of 16, 256 and 4096
neighbours, the bits that all of them share; a search drops a whole run once
the shared bits alone differ in more than two places, or once all of the run
is already linked to the fingerprint searched for. Tasks return a chain of
links for each group, never all of its pairs.

Defined cases: a null or empty text has the fingerprint zero and is linked like
any other; exact copies share a fingerprint and enter the search once; rows
without an id get the group's smallest id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.graph import components
from tickerlake.llm.texts import LONG, lower_words, per_text, struct
from tickerlake.session import materialize

BITS = 2  # most bits in which linked fingerprints differ
WIDTH = 3  # words in a shingle
SEED = 42
FAN = 16  # neighbours that one index node covers
LEVELS = 3


def fingerprint(text: bytes | None, width: int = WIDTH) -> int:
    """SimHash of a text's word shingles as a signed 64-bit number."""
    words = lower_words(text)
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= width:
        hashes = [xxhash.xxh64_intdigest(joined, SEED)]
    else:
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        starts = np.concatenate([[0], ends[:-width]])
        digest = xxhash.xxh64_intdigest
        hashes = [digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), (ends[width - 1:] - 1).tolist(), strict=True)]
    rows = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(rows), 1 << 16):
        ones += np.unpackbits(rows[i:i + (1 << 16)], axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(rows), bitorder="little").view("<i8")[0])


def gray_rank(x: np.ndarray) -> np.ndarray:
    """Place of each number in the order where neighbours differ in one bit."""
    x = x.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        x ^= x >> np.uint64(shift)
    return x


def _tables() -> list[int]:
    """Bit masks of the nine tables: a third of the bits, and a third of the rest."""
    def cuts(bits: list[int]) -> list[list[int]]:
        return [bits[len(bits) * i // 3: len(bits) * (i + 1) // 3] for i in range(3)]

    masks = []
    for block in cuts(list(range(64))):
        for part in cuts([b for b in range(64) if b not in block]):
            masks.append(sum(1 << b for b in [*block, *part]))
    return masks


TABLES = _tables()


class Groups:
    """Which members are linked, as the smallest member reachable from each."""

    def __init__(self, n: int) -> None:
        self.root = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            x, y = self.root[a], self.root[b]
            apart = x != y
            if not apart.any():
                return
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(self.root, np.maximum(x, y), np.minimum(x, y))
            while (up := self.root[self.root]).tobytes() != self.root.tobytes():
                self.root = up


def neighbours(prints: np.ndarray, ends: np.ndarray, bits: int = BITS, block: int = 8192) -> np.ndarray:
    """Group of each of the sorted ``prints``, as the position of the group's first member.

    Links hold between positions i < j < ends[i] that differ in at most ``bits`` bits.
    """
    n = len(prints)
    groups = Groups(n)
    nodes = []  # per level: what all members share, and where they agree
    both, either = prints, prints
    for _ in range(LEVELS):
        starts = np.arange(0, len(both), FAN)
        both, either = np.bitwise_and.reduceat(both, starts), np.bitwise_or.reduceat(either, starts)
        nodes.append((both, ~(both ^ either)))
    searched = np.flatnonzero(ends > np.arange(n) + 1)
    for at in range(0, len(searched), block):
        query = searched[at:at + block]
        span = FAN ** LEVELS
        first, last = (query + 1) // span, (ends[query] - 1) // span
        count = last - first + 1
        who = np.repeat(query, count)
        node = np.repeat(first - np.cumsum(count) + count, count) + np.arange(len(who))
        for level in range(LEVELS - 1, -1, -1):
            span = FAN ** (level + 1)
            pattern, shared = nodes[level]
            near = np.bitwise_count((prints[who] ^ pattern[node]) & shared[node]) <= bits
            who, node = who[near], node[near]
            lows, highs = (np.minimum.reduceat(groups.root, np.arange(0, n, span)),
                           np.maximum.reduceat(groups.root, np.arange(0, n, span)))
            new = (lows[node] != highs[node]) | (lows[node] != groups.root[who])
            who, node = who[new], node[new]
            step = span // FAN
            who = np.repeat(who, FAN)
            node = np.repeat(node * FAN, FAN) + np.tile(np.arange(FAN), len(node))
            inside = (node * step < ends[who]) & ((node + 1) * step > who + 1) & (node * step < n)
            who, node = who[inside], node[inside]
        near = np.bitwise_count(prints[who] ^ prints[node]) <= bits
        groups.link(who[near], node[near])
    return groups.root


def links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints ``fp`` within two bits of each other."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [b for b in batches if b.num_rows]
        if not found:
            return
        table = pa.Table.from_batches(found)
        copy, fp = table["table"].to_numpy(), table["fp"].to_numpy().view(np.uint64)
        key = fp & np.array(TABLES, np.uint64)[copy]
        order = np.lexsort((gray_rank(fp), gray_rank(key), copy))
        copy, fp, key = copy[order], fp[order], key[order]
        new = np.concatenate([[True], (copy[1:] != copy[:-1]) | (key[1:] != key[:-1])])
        runs = np.flatnonzero(new)
        ends = np.append(runs[1:], len(fp))[np.cumsum(new) - 1]
        root = neighbours(fp, ends)
        linked = np.flatnonzero(root != np.arange(len(fp)))
        yield pa.RecordBatch.from_arrays([pa.array(fp[linked].view(np.int64)), pa.array(fp[root[linked]].view(np.int64))],
                                         names=["a", "b"])

    masks = F.array(*(F.lit(m - (1 << 64) if m >> 63 else m) for m in TABLES))
    dealt = prints.select("fp", F.posexplode(masks).alias("table", "mask"))
    return (dealt.repartition("table", F.col("fp").bitwiseAND(F.col("mask"))).select("table", "fp")
            .mapInArrow(search, "a long, b long").distinct())


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Fingerprint and group of every row: doc_id, fp, component_id (the group's smallest doc_id). Repeated rows stay."""
    hashed = per_text(lambda: lambda text: (fingerprint(text),), struct(fp=LONG))
    own = materialize(docs.select("doc_id", hashed("text")["fp"].alias("fp")))
    prints = materialize(own.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    roots = components(links(prints))
    placed = (prints.join(roots, prints["fp"] == roots["node"], "left")
              .select("fp", "first_id", F.coalesce("root", "fp").alias("root")))
    smallest = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = placed.join(smallest, "root").select("fp", "component_id")
    return own.join(groups, "fp").select("doc_id", "fp", "component_id")


def near_duplicate_report(docs: DataFrame) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every document."""
    return near_duplicates(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each group, the one with the smallest id; of rows with equal ids any one, and one without an id only
    where the group has no other. Rows get stored numbers first, so repeated and missing ids are told apart."""
    number = "_row" + "_" * max(map(len, docs.columns))  # no column has this name
    rows = materialize(docs.withColumn(number, F.monotonically_increasing_id()))
    turn = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", F.col(number).alias("number"))
    gone = near_duplicates(rows.select(turn.alias("doc_id"), "text")).where("doc_id.number <> component_id.number")
    return rows.join(gone.select(F.col("doc_id.number").alias(number)), number, "left_anti").select(docs.columns)
