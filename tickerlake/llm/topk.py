"""Exact search for the vectors with the largest inner products, by a dual-tree walk.

Queries and data are each arranged in a cover tree: a node has a centre and the
radius that covers all vectors below it. For a pair of nodes the inner products
are at most ``c*x + |c|*r_x + |x|*r_c + r_c*r_x``. A pair is dropped when that
lies below the worst kth score found so far by any query of the group. Each
group of queries hands the data nodes that are left on to its parts, so one
numpy step judges many pairs.

Queries and data are dealt into blocks of bounded size, and each pair of blocks
is searched by itself on an executor; a window over the k best of every data
block picks the final ones.

Components become ``floor(256 * x)``, and all scores are exact integers. Defined
cases: vectors that are null, or hold a null or a component that isn't finite,
take no part; only vectors of equal length are compared; rows with the query's
own id are never its results, so repeated rows don't find each other; a score
beyond 64 bits is set to the nearest 64-bit number.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 20_000
DATA_BLOCK = 10_000
MOST_TASKS = 10_000  # beyond it, a task searches several pairs of blocks, one after the other
LEAF, QUERY_LEAF = 8, 32  # most vectors of a node without parts, unless they are equal
CENTRES, TRIED = 8, 64  # parts of a node, and the vectors among which their centres are looked for
FIRST_LEAVES = 16  # compared first, to learn what a good score is
AT_ONCE = 512  # leaves compared in one step
EXACT = float(1 << 53)
LEAST, MOST = -(1 << 63), (1 << 63) - 1


@dataclass
class Tree:
    """Cover tree. Node i holds the vectors ``order[start[i]:end[i]]``; its parts are the nodes from ``first[i]`` to ``last[i]``."""

    order: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    last: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    length: np.ndarray

    @property
    def leaves(self) -> np.ndarray:
        return np.flatnonzero(self.first == self.last)


def parts_of(own: np.ndarray, away: np.ndarray, most: int) -> np.ndarray:
    """Part of each vector of a node: that of the nearest of a few centres which lie far from each other."""
    tried = own[::-(-len(own) // TRIED)]
    chosen, gap = [0], ((tried - tried[0]) ** 2).sum(axis=1)
    while len(chosen) < most and gap.max() > 0:
        chosen.append(int(gap.argmax()))
        gap = np.minimum(gap, ((tried - tried[chosen[-1]]) ** 2).sum(axis=1))
    centres = tried[chosen]
    part = ((centres ** 2).sum(axis=1) - 2 * (own @ centres.T)).argmin(axis=1)
    if (part == part[0]).all():  # the inner half and the outer half
        part = np.argsort(np.argsort(away, kind="stable")) * 2 // len(own)
    return part


def cover_tree(points: np.ndarray, leaf: int = LEAF) -> Tree:
    order, spans, parts, shapes = np.arange(len(points)), [(0, len(points))], [], []
    for start, end in spans:  # grows while nodes are divided
        own = points[order[start:end]]
        centre = own.mean(axis=0)
        away = np.sqrt(((own - centre) ** 2).sum(axis=1))
        radius = float(away.max(initial=0))
        shapes.append((centre, radius * (1 + 1e-9) + 1e-6, np.sqrt(centre @ centre)))
        first = len(spans)
        if len(own) > leaf and (own != own[0]).any():
            part = parts_of(own, away, min(CENTRES, -(-len(own) // leaf)))
            turn = np.argsort(part, kind="stable")
            order[start:end] = order[start:end][turn]
            cuts = (start + 1 + np.flatnonzero(np.diff(part[turn]))).tolist()
            spans += zip([start, *cuts], [*cuts, end], strict=True)
        parts.append((first, len(spans)))
    return Tree(order, *np.array(spans).T, *np.array(parts).T, *map(np.array, zip(*shapes, strict=True)))


def ranges(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All numbers from each start to before its end, one range after the other."""
    sizes = end - start
    return np.arange(sizes.sum()) + np.repeat(start - np.cumsum(sizes) + sizes, sizes)


class Search:
    """The k best data rows for each query of one vector length, kept over several blocks of data."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int) -> None:
        self.tree, self.k = cover_tree(vectors, QUERY_LEAF), k
        self.ids, self.vectors = ids[self.tree.order], vectors[self.tree.order]
        self.lengths = np.sqrt((self.vectors ** 2).sum(axis=1))
        self.score = np.full((len(ids), k), -np.inf)
        self.found = np.full((len(ids), k), MOST)
        self.enough = np.full(len(ids), -np.inf)  # a score that k data rows are known to reach
        self.compared = 0  # pairs of vectors

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        if len(ids) and len(self.ids):
            self.data_tree = cover_tree(vectors)
            self.data_ids, self.data = ids[self.data_tree.order], vectors[self.data_tree.order]
            self.first_look()
            self.walk(0, np.zeros(1, int))

    def first_look(self) -> None:
        """Set ``enough`` from the leaves whose centres suit each group of queries best."""
        x, leaves = self.data_tree, self.data_tree.leaves
        for q in self.tree.leaves.tolist():
            fit = x.centre[leaves] @ self.tree.centre[q]
            best = leaves[np.argpartition(-fit, FIRST_LEAVES)[:FIRST_LEAVES]] if len(leaves) > FIRST_LEAVES else leaves
            rows = slice(self.tree.start[q], self.tree.end[q])
            scores, _ = self.scores(rows, best)
            if scores.shape[1] >= self.k:
                self.enough[rows] = np.maximum(self.enough[rows], np.partition(scores, -self.k, axis=1)[:, -self.k])

    def scores(self, rows: slice, leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores of some queries with all vectors of some leaves, and the vectors' ids."""
        held = ranges(self.data_tree.start[leaves], self.data_tree.end[leaves])
        scores, ids = self.vectors[rows] @ self.data[held].T, self.data_ids[held]
        self.compared += scores.size
        scores[self.ids[rows][:, None] == ids] = -np.inf
        return scores, ids

    def limit(self, rows: slice) -> np.ndarray:
        """What a score must reach to matter to each query."""
        return np.maximum(self.score[rows, -1], self.enough[rows])

    def walk(self, q: int, nodes: np.ndarray) -> None:
        """Search some data nodes for all queries of node ``q``."""
        own, x = self.tree, self.data_tree
        rows, leaf = slice(own.start[q], own.end[q]), own.first[q] == own.last[q]
        done = []
        while len(nodes):
            reach = own.length[q] * x.radius[nodes] + x.length[nodes] * own.radius[q] + own.radius[q] * x.radius[nodes]
            most = (x.centre[nodes] @ own.centre[q] + reach) * (1 + 1e-12) + 1e-3 + 1e-9 * own.length[q] * x.length[nodes]
            nodes = nodes[most >= self.limit(rows).min()]
            divide = (x.first[nodes] < x.last[nodes]) & (leaf | (x.radius[nodes] >= own.radius[q]))
            done.append(nodes[~divide])
            nodes = ranges(x.first[nodes[divide]], x.last[nodes[divide]])
        nodes = np.concatenate(done)
        if leaf:
            self.compare(rows, nodes)
        elif len(nodes):
            for part in range(own.first[q], own.last[q]):
                self.walk(part, nodes)

    def compare(self, rows: slice, leaves: np.ndarray) -> None:
        """Compare a few queries with those leaves that any of them still needs, the most promising first."""
        x = self.data_tree
        most = self.vectors[rows] @ x.centre[leaves].T + self.lengths[rows, None] * x.radius[leaves]
        most += 1e-3 + 1e-9 * self.lengths[rows, None] * (x.length[leaves] + x.radius[leaves])
        turn = np.argsort(-(most - np.maximum(self.limit(rows), -EXACT)[:, None]).max(axis=0), kind="stable")
        leaves, most, size = leaves[turn], most[:, turn], FIRST_LEAVES
        while len(leaves):
            needed = (most >= self.limit(rows)[:, None]).any(axis=0)
            leaves, most = leaves[needed], most[:, needed]
            if len(leaves):
                self.keep_best(rows, *self.scores(rows, leaves[:size]))
            leaves, most, size = leaves[size:], most[:, size:], AT_ONCE

    def keep_best(self, rows: slice, scores: np.ndarray, ids: np.ndarray) -> None:
        last, name = self.score[rows, -1:], self.found[rows, -1:]
        better = (scores > last) | ((scores == last) & (ids < name))
        who, which = np.nonzero(better & (scores >= self.enough[rows, None]) & np.isfinite(scores))
        if len(who):
            hit = np.unique(who)
            at = rows.start + hit
            every = np.concatenate([scores[who, which], self.score[at].ravel()])
            names = np.concatenate([ids[which], self.found[at].ravel()])
            who = np.concatenate([who, np.repeat(hit, self.k)])
            order = np.lexsort((names, -every, who))
            best = order[np.searchsorted(who[order], hit)[:, None] + np.arange(self.k)]
            self.score[at], self.found[at] = every[best], names[best]

    def results(self) -> Iterator[tuple[int, int, int]]:
        for i, k in zip(*np.nonzero(np.isfinite(self.score)), strict=True):
            yield int(self.ids[i]), int(self.found[i, k]), int(self.score[i, k])


class ExactSearch(Search):
    """The same results for components so large that scores don't fit a double: all pairs, in whole numbers."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int) -> None:
        self.ids, self.vectors, self.k = ids, vectors, k
        self.best: list[list[tuple[int, int]]] = [[] for _ in ids]

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        data = [[int(c) for c in v] for v in vectors]
        for i, (own, query) in enumerate(zip(self.ids.tolist(), self.vectors, strict=True)):
            q = [int(c) for c in query]
            scores = [(-sum(a * b for a, b in zip(q, v, strict=True)), name)
                      for name, v in zip(ids.tolist(), data, strict=True) if name != own]
            self.best[i] = sorted(self.best[i] + scores)[:self.k]

    def results(self) -> Iterator[tuple[int, int, int]]:
        for own, best in zip(self.ids.tolist(), self.best, strict=True):
            for score, name in best:
                yield own, name, min(max(-score, LEAST), MOST)


def by_length(ids: pa.Array, vectors: pa.Array) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Usable vectors as whole numbers, by their length."""
    lengths = np.where(vectors.is_valid().to_numpy(zero_copy_only=False) & ids.is_valid().to_numpy(zero_copy_only=False),
                       vectors.value_lengths().fill_null(-1).to_numpy(), -1)
    starts = vectors.offsets.to_numpy()[:-1]
    values = np.floor(256 * vectors.values.to_numpy(zero_copy_only=False).astype(np.float64))
    names = ids.fill_null(0).to_numpy()
    found = {}
    for n in np.unique(lengths[lengths >= 0]).tolist():
        rows = np.flatnonzero(lengths == n)
        matrix = values[starts[rows][:, None] + np.arange(n)]
        whole = np.isfinite(matrix).all(axis=1)
        found[n] = names[rows[whole]], matrix[whole]
    return found


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """For each row marked by ``is_query``, the k rows with the largest inner products.

    ``vectors`` has vec_id and embedding. Returns query_id, rank from 1, vec_id,
    score; among equal scores the smaller vec_id comes first. A query row that
    occurs more than once is searched once and returns k rows in all; query rows
    with one id but different vectors share one ranking.
    """
    columns = [F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")]
    usable = F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()
    rows, queries = vectors.where(usable).select(columns), vectors.where(usable & is_query).select(columns).distinct()
    n_queries, n_rows = (max(-(-df.count() // size), 1) for df, size in ((queries, QUERY_BLOCK), (rows, DATA_BLOCK)))

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        """Rows with the number of their own block, once for each block of the other side."""
        pairs = df.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias(own),
                          F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other))
        return pairs.repartition(min(n_queries * n_rows, MOST_TASKS), "query_block", "row_block")

    pair = ["query_block", "row_block"]
    found = (dealt(queries, "query_block", n_queries, "row_block", n_rows).groupBy(*pair)
             .cogroup(dealt(rows, "row_block", n_rows, "query_block", n_queries).groupBy(*pair))
             .applyInArrow(searcher(k), "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def searcher(k: int):
    """Function for ``applyInArrow`` that finds the k best rows of a block for each query of another."""
    def search(queries: pa.Table, rows: pa.Table) -> pa.Table:
        asked, held = (by_length(t["vec_id"].combine_chunks(), t["embedding"].combine_chunks()) for t in (queries, rows))
        found: list[tuple[int, int, int]] = []
        for n in asked.keys() & held.keys():
            (own_ids, own), (ids, data) = asked[n], held[n]
            largest = max(np.abs(own).max(initial=0), 1) * max(n, 1)
            small = np.abs(data).max(axis=1, initial=0) * largest < EXACT
            for kind, part in ((Search, small), (ExactSearch, ~small)):
                if part.any() and len(own):
                    one = kind(own_ids, own, k)
                    one.add(ids[part], data[part])
                    found += one.results()
        return pa.table([pa.array(c, pa.int64()) for c in (zip(*found, strict=True) if found else ((), (), ()))],
                        names=["query_id", "vec_id", "score"])

    return search
