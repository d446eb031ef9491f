"""Packing of documents into training sequences of a fixed length.

Documents keep their order. Their token ids are laid end to end and cut into
sequences of at most ``size`` ids. Cuts are chosen by dynamic programming: each
costs the padding of its sequence, plus a penalty where it truncates a document
at the end of a sentence, and a larger one inside a very long sentence. The
best cut before each position is the least of ``cost + position`` over the last
``size`` ids, kept in a monotone queue, so the time is linear.

Every task packs the documents of its own input split, in order, a stretch at a
time, and passes nothing on. The ids that remain at its end are cut into powers
of two, which need no padding.

Defined cases: a null or empty text is the end mark alone; rows without an id
or with equal ids are packed like any other.
"""

from __future__ import annotations

import json
import zlib
from bisect import bisect_right
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

SIZE = 1024
END_ID = 0
SENTENCE_PENALTY = 2
WORD_PENALTY = 24
LONGEST_GAP = 64  # ids between places where a sentence may be cut
STRETCH = 1 << 20  # ids that are laid out at once
LONG_WORD = 2000

#: The split pattern of byte-level BPE vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_signs() -> dict[str, int]:
    """The printable sign that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Encoder:
    """Token ids as the tokenizers library gives them for a byte-level BPE file.

    Ids of such files rise in merge order, which is what tiktoken's faster
    merging needs. Texts with extremely long words go to the tokenizers library,
    whose time does not grow with the square of a word's length.
    """

    def __init__(self, definition: str) -> None:
        signs = byte_signs()
        spec = json.loads(definition)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(signs[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self.fast = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.exact = Tokenizer.from_str(definition)
        self.exact.no_truncation()
        self.exact.no_padding()
        self.ends = np.zeros(max([*ranks.values(), *special.values()]) + 1, bool)
        for token, i in ranks.items():
            self.ends[i] = token.rstrip(b"\"')").endswith((b".", b"!", b"?", b"\n"))

    def encode(self, text: bytes | None) -> np.ndarray:
        """Ids of a text and the end mark."""
        if not text:
            return np.array([END_ID], np.uint32)
        whole = text.decode("utf-8", "replace")
        if max(map(len, text.split()), default=0) > LONG_WORD or len(text) > 100 * (text.count(b" ") + 20):
            ids = np.array(self.exact.encode(whole, add_special_tokens=False).ids, np.uint32)
        else:
            ids = self.fast.encode_to_numpy(whole, allowed_special="all")
        return np.append(ids, np.uint32(END_ID))


def places(ids: np.ndarray, doc_ends: np.ndarray, sentence_end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where cuts may lie, and what each costs: after documents, after sentences, and in long sentences."""
    cost = np.full(len(ids) + 1, -1, np.int64)
    cost[1:][sentence_end[ids]] = SENTENCE_PENALTY
    cost[doc_ends] = 0
    cost[0] = cost[-1] = 0
    at = np.flatnonzero(cost >= 0)
    gaps = np.diff(at)
    for i in np.flatnonzero(gaps > LONGEST_GAP):
        cost[at[i] + LONGEST_GAP:at[i + 1]:LONGEST_GAP] = WORD_PENALTY
    at = np.flatnonzero(cost >= 0)
    return at, cost[at]


def best_cuts(at: list[int], cost: list[int], size: int) -> list[int]:
    """The cuts of least padding and penalties from the first to the last place. The last sequence costs
    nothing: it goes on with later documents, or is cut to need no padding."""
    best = [0] * len(at)  # cost up to each place, plus the place itself
    before = [0] * len(at)
    queue: deque[int] = deque([0])
    best[0] = at[0]
    for j in range(1, len(at) - 1):
        here = at[j]
        while at[queue[0]] < here - size:
            queue.popleft()
        i = queue[0]
        before[j] = i
        total = best[j] = best[i] + size + cost[j]  # size - (here - at[i]) padding, plus here
        while queue and best[queue[-1]] >= total:
            queue.pop()
        queue.append(j)
    if len(at) < 2:
        return at
    near = [i for i in range(max(0, len(at) - 1 - size), len(at) - 1) if at[i] >= at[-1] - size]
    cuts = [len(at) - 1, min(near, key=lambda i: (best[i] - at[i], -i))]
    while cuts[-1]:
        cuts.append(before[cuts[-1]])
    return [at[i] for i in reversed(cuts)]


def powers_of_two(start: int, end: int) -> list[int]:
    """Cuts that split a stretch into parts whose lengths are powers of two."""
    cuts = [start]
    while cuts[-1] < end:
        cuts.append(cuts[-1] + (1 << (end - cuts[-1]).bit_length() - 1))
    return cuts


COLUMNS = {"doc_id": pa.int64(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64(),
           "doc_tokens": pa.int64(), "sequence_id": pa.int64(), "offset": pa.int64()}


class Packer:
    """Lays out one input split."""

    def __init__(self, encoder: Encoder, size: int, first_sequence: int, with_ids: bool) -> None:
        self.encoder, self.size, self.sequence, self.with_ids = encoder, size, first_sequence, with_ids
        self.docs: list[tuple[int | None, int, np.ndarray]] = []  # id, ids already cut off, the rest
        self.held = 0

    def add(self, doc_id: int | None, text: bytes | None) -> Iterator[pa.RecordBatch]:
        ids = self.encoder.encode(text)
        self.docs.append((doc_id, 0, ids))
        self.held += len(ids)
        if self.held >= STRETCH:
            yield self.flush(last=False)

    def flush(self, last: bool) -> pa.RecordBatch:
        """Pieces of all finished sequences; the ids after them wait for more documents."""
        ids = np.concatenate([d[2] for d in self.docs]) if self.docs else np.empty(0, np.uint32)
        ends = np.cumsum([len(d[2]) for d in self.docs], dtype=np.int64)
        at, cost = places(ids, ends, self.encoder.ends)
        cuts = best_cuts(at.tolist(), cost.tolist(), self.size)
        if last and len(cuts) > 1:
            cuts = cuts[:-2] + powers_of_two(cuts[-2], cuts[-1])
        elif len(cuts) > 1:
            cuts.pop()
        rows: list[tuple] = []
        stop_at = ends.tolist()
        for start, stop in zip(cuts, cuts[1:], strict=False):
            d = bisect_right(stop_at, start)
            offset = 0
            while start < stop:
                doc_id, gone, own = self.docs[d]
                end = min(stop, stop_at[d])
                piece = ids[start:end]
                rows.append((doc_id, start - (stop_at[d] - len(own)) + gone, end - start, zlib.crc32(piece.tobytes()),
                             gone + len(own), self.sequence, offset, *([piece] if self.with_ids else [])))
                offset += end - start
                start, d = end, d + 1
            self.sequence += 1
        d = bisect_right(stop_at, cuts[-1])
        rest = []
        for k in range(d, len(self.docs)):
            doc_id, gone, own = self.docs[k]
            cut = max(0, cuts[-1] - (stop_at[k] - len(own)))
            rest.append((doc_id, gone + cut, own[cut:]))
        self.docs, self.held = rest, sum(len(r[2]) for r in rest)
        kinds = COLUMNS | ({"ids": pa.list_(pa.int32())} if self.with_ids else {})
        values = list(zip(*rows, strict=True)) or [()] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, kinds.values(), strict=True)],
                                          names=list(kinds))


def pack(docs: DataFrame, tokenizer: str, size: int = SIZE, with_ids: bool = True) -> DataFrame:
    """Pieces of documents in sequences of at most ``size`` ids.

    ``tokenizer`` is the definition (JSON text) of a byte-level BPE. One row per
    piece: doc_id, start and length in the document's ids, a CRC-32 of the ids,
    doc_tokens, sequence_id, offset in the sequence, and the ids themselves
    unless ``with_ids`` is false.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(Encoder(shared.value), size, TaskContext.get().partitionId() << 32, with_ids)
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.large_binary()), strict=True):
                yield from packer.add(doc_id, text.as_buffer().to_pybytes() if text.is_valid else None)
        yield packer.flush(last=True)

    columns = ", ".join(f"{name} long" for name in COLUMNS) + (", ids array<int>" if with_ids else "")
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(lay_out, columns)
