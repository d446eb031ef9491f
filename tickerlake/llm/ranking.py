"""Ranked search of documents by words.

Terms are dealt to a few owners, rare terms to the first and the most frequent
to the last. Documents are dealt to shards of limited size. For each shard, a
bundle of items passes from owner to owner and carries a sparse account of the
documents found so far with their scores. Each owner adds what its own terms
give. As frequent terms come last, few documents travel between owners; the
last one picks the best of its shard, and the best of all shards are the result.

The score is a variant of BM25 in whole numbers, so it depends neither on the
order of terms nor on how the documents are spread over tasks.

Defined cases: documents without terms are never found; each row is a document
of its own, also if rows repeat a doc_id, and rows without an id come before
others of the same score; rows that repeat an item_id are one item with the
terms of all of them; items without terms find nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.llm.texts import LONG, plain_words, struct, text_blocks
from tickerlake.session import materialize

BLOCK_WORDS = 1_000_000  # words of items looked up in one pass over the texts
BUNDLE = 256  # items that travel together
SHARD = 16_384  # documents in a shard, on average
#: Share of all additions left to the owners after the first, the second and the third.
LEFT_TO_DO = (511 / 512, 63 / 64, 7 / 8)
NO_ID = np.iinfo(np.int64).min

ACCOUNTS = "shard long, item int, docs array<long>, scores array<long>"
POSTINGS = "shard long, row long, doc_id long, n long, terms array<int>, tf array<int>"


def count_terms(docs: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """Per document with a term: row, doc_id, n (all terms with repeats), and the given ``terms`` in it with their counts."""
    @F.arrow_udf(struct(n=LONG, terms=T.ArrayType(T.IntegerType()), tf=T.ArrayType(T.IntegerType())))
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sizes, found, times = [], [np.empty(0, np.int32)], [np.empty(0, np.int32)]
            for t in batch.cast(pa.large_binary()):
                words = plain_words(t.as_buffer().to_pybytes() if t.is_valid else None)
                numbers = np.fromiter(map(terms.get, words, repeat(-1)), np.int32, len(words))
                own, n = np.unique(numbers[numbers >= 0], return_counts=True)
                sizes.append(len(words))
                found.append(own)
                times.append(n.astype(np.int32))
            offsets = pa.array(np.cumsum([len(f) for f in found]), pa.int32())
            yield pa.StructArray.from_arrays(
                [pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(offsets, np.concatenate(found)),
                 pa.ListArray.from_arrays(offsets, np.concatenate(times))], names=["n", "terms", "tf"])

    counted = docs.select(F.col("doc_id").cast("long").alias("doc_id"), count("text").alias("c"))
    return counted.select(F.monotonically_increasing_id().alias("row"), "doc_id", "c.*").where("n > 0")


def owners(df: np.ndarray, uses: np.ndarray) -> np.ndarray:
    """Owner of each term, by its document frequency and the number of items that use it."""
    order = np.argsort(df, kind="stable")
    done = np.cumsum((df * uses)[order])
    owner = np.empty(len(df), np.int64)
    owner[order] = np.searchsorted((1 - np.array(LEFT_TO_DO)) * done[-1], done, "left")
    return owner


def _flat(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Values of a column of lists, and each list's length."""
    whole = lists.combine_chunks()
    if isinstance(whole, pa.ChunkedArray):
        whole = pa.concat_arrays(whole.chunks) if whole.num_chunks else pa.array([], lists.type)
    return whole.flatten().to_numpy(zero_copy_only=False), whole.value_lengths().to_numpy(zero_copy_only=False)


def _postings(counted: DataFrame, owned: np.ndarray, shards: int) -> DataFrame:
    """Every document with those of its terms that ``owned`` marks."""
    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, lengths = _flat(pa.chunked_array([batch["terms"]]))
            keep = owned[terms]
            offsets = np.concatenate([[0], np.cumsum(keep)])[np.concatenate([[0], np.cumsum(lengths)])]
            offsets = pa.array(offsets, pa.int32())
            tf = _flat(pa.chunked_array([batch["tf"]]))[0]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in ("shard", "row", "doc_id", "n")), pa.ListArray.from_arrays(offsets, terms[keep]),
                 pa.ListArray.from_arrays(offsets, tf[keep])], names=["shard", "row", "doc_id", "n", "terms", "tf"])

    shard = F.pmod(F.xxhash64("row"), F.lit(shards)).alias("shard")
    return counted.select(shard, "row", "doc_id", "n", "terms", "tf").mapInArrow(pick, POSTINGS)


def _add_owner(items: list[np.ndarray], weights: np.ndarray, n_docs: int, n_terms: int, best: int | None):
    """Function that adds one owner's terms to the accounts of a shard.

    With ``best`` set, it returns each item's best documents by doc_id in place of the accounts.
    """
    def add(accounts: pa.Table, postings: pa.Table) -> pa.Table:
        terms, lengths = _flat(postings["terms"])
        tf = _flat(postings["tf"])[0].astype(np.int64)
        docs, carried = _flat(accounts["docs"])
        scores = _flat(accounts["scores"])[0]
        rows = np.unique(np.concatenate([postings["row"].to_numpy(), docs]))
        place = np.searchsorted(rows, postings["row"].to_numpy())
        length = 50 + 50 * postings["n"].to_numpy() * n_docs // n_terms
        gain = weights[terms] * (1_000_000_000 * tf // (1000 * tf + 20 * np.repeat(length, lengths)))
        by_term = np.argsort(terms, kind="stable")
        terms, gain, where = terms[by_term], gain[by_term], np.repeat(place, lengths)[by_term]
        ends = np.cumsum(carried)
        earlier = {item: slice(end - n, end) for item, end, n in
                   zip(accounts["item"].to_pylist(), ends.tolist(), carried.tolist(), strict=True)}
        names = np.full(len(rows), NO_ID)
        names[place] = postings["doc_id"].fill_null(NO_ID).to_numpy()
        shard = (postings if len(postings) else accounts)["shard"][0].as_py()
        out = []
        for item, wanted in enumerate(items):
            total = np.zeros(len(rows), np.int64)
            if item in earlier:
                total[np.searchsorted(rows, docs[earlier[item]])] = scores[earlier[item]]
            for a, b in zip(np.searchsorted(terms, wanted), np.searchsorted(terms, wanted, "right"), strict=True):
                total[where[a:b]] += gain[a:b]
            found = np.flatnonzero(total)
            if best is not None:
                if len(found) > best:
                    found = found[total[found] >= np.partition(total[found], -best)[-best]]
                found = found[np.lexsort((names[found], -total[found]))[:best]]
            if len(found):
                out.append((shard, item, (names if best is not None else rows)[found], total[found]))
        columns = list(zip(*out, strict=True)) or [()] * 4
        return pa.table([pa.array(c, t) for c, t in zip(
            columns, (pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64())), strict=True)],
            names=["shard", "item", "docs", "scores"])
    return add


def _search(counted: DataFrame, items: list[np.ndarray], df: np.ndarray, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """item (its place in the list), doc_id and score of the best ``k`` documents of every shard."""
    spark = counted.sparkSession
    weights = np.array([int(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in df.tolist()])
    owner = owners(df, np.bincount(np.concatenate(items), minlength=len(df)))
    accounts = spark.createDataFrame([], ACCOUNTS)
    last = len(LEFT_TO_DO)
    for turn in range(last + 1):
        # Rows without terms stay for the last owner only, which needs every document's id.
        postings = _postings(counted, owner == turn, -(-n_docs // SHARD))
        postings = postings if turn == last else postings.where(F.size("terms") > 0)
        add = _add_owner(items, weights, n_docs, n_terms, k if turn == last else None)
        accounts = accounts.groupBy("shard").cogroup(postings.groupBy("shard")).applyInArrow(add, ACCOUNTS)
    return (accounts.select("item", F.explode(F.arrays_zip("docs", "scores")).alias("d"))
            .select("item", F.nullif("d.docs", F.lit(int(NO_ID))).alias("doc_id"), F.col("d.scores").alias("score")))


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each item: item_id, rank, doc_id, score."""
    spark = docs.sparkSession
    id_type = items.schema["item_id"].dataType
    result = spark.createDataFrame([], T.StructType([
        T.StructField("item_id", id_type), *struct(rank=T.IntegerType(), doc_id=LONG, score=LONG)]))
    joined = items.groupBy("item_id").agg(F.array_join(F.collect_set("text"), " ").alias("text"))
    for block in text_blocks(joined, BLOCK_WORDS):
        terms: dict[bytes, int] = {}
        wanted = [np.array(sorted({terms.setdefault(w, len(terms)) for w in words})) for _, words in block]
        counted = materialize(count_terms(docs, terms))
        n_docs, n_terms = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        if not n_docs:
            break
        df = np.zeros(len(terms), np.int64)
        held = counted.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
        df[held["term"].to_numpy()] = held["count"].to_numpy()
        for at in range(0, len(block), BUNDLE):
            found = _search(counted, wanted[at:at + BUNDLE], df, n_docs, n_terms, k)
            order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_first("doc_id"))
            top = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            names = spark.createDataFrame([(i, name) for i, (name, _) in enumerate(islice(block, at, at + BUNDLE))],
                                          T.StructType([T.StructField("item", T.IntegerType()), T.StructField("item_id", id_type)]))
            result = result.unionByName(top.join(names, "item").select("item_id", "rank", "doc_id", "score"))
    return result
