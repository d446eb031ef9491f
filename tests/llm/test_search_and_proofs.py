"""Contamination, ranked search and hash trees against brute-force versions, on small invented texts with odd rows."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickerlake.llm import contamination, manifest, ranking

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, matches string, tree int, score int"
ITEMS = "item_id long, text string, n_words int"
TERMS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return TERMS.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


@pytest.fixture(scope="module")
def items():
    rng = random.Random(2)
    lines = [" ".join(rng.choice("alpha beta gamma delta über 漢字 x1 Omega".split()) for _ in range(n)) for n in (30, 14, 10, 9, 3, 1)]
    return [*enumerate(lines), (7, lines[0]), (7, "another text of item seven, which repeats an id"), (8, None), (9, " .,; "),
            (None, "an item without an id but with more than ten words in it"), (0, lines[0])]


@pytest.fixture(scope="module")
def rows(items):
    rng = random.Random(3)
    texts = [None, "", " \n", "!?", "x1"]
    for i in range(120):
        prose = [rng.choice("river barley Fields of stone and the quiet alpha beta omega".split()) for _ in range(rng.randint(1, 60))]
        passage = words(rng.choice(items)[1])
        at = rng.randint(0, len(prose))
        texts.append(", ".join([*prose[:at], *passage[rng.randint(0, 3):], *(passage if i % 7 == 0 else []), *prose[at:]]))
    texts.append("alpha " * 20000 + "beta " * 30)
    groups = [None, "", "en", "fr", *(f"l{i}" for i in range(9)), "é"]
    found = [(i * (-1) ** i * (1 if i % 5 else 1 << 40), "s", rng.choice(groups[:4]) if i % 4 else groups[i // 4 % 14], len(t or ""), t, "clash", 1, 2)
             for i, t in enumerate(texts)]
    return [*found, *found[:20], (None, None, "en", None, "no id", None, None, None), (3, "other", found[3][2], 1, "same id", "", 0, 0)]


def without_text(spark):
    return spark.createDataFrame([], SCHEMA), spark.createDataFrame([], ITEMS)


def test_contamination_equals_window_lookup(spark, rows, items, monkeypatch):
    windows = defaultdict(set)
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[i:i + 10])].add("" if item is None else str(item))
    want = Counter()
    for doc_id, _, _, _, text, *_ in rows:
        w, hit, found = words(text), set(), set()
        for size in {len(k) for k in windows}:
            for i in range(len(w) - size + 1):
                if tuple(w[i:i + size]) in windows:
                    hit.update(range(i, i + size))
                    found |= windows[tuple(w[i:i + size])]
        want[doc_id, len(w), len(hit), len(found), sha(",".join(sorted(found))), bool(hit)] += 1
    docs, probes = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(*i, 5) for i in items], ITEMS)
    assert Counter(map(tuple, contamination.contamination_report(docs, probes).collect())) == want
    clean = contamination.drop_contaminated(docs, probes)
    assert clean.columns == docs.columns
    assert clean.count() == sum(n for row, n in want.items() if not row[-1])
    monkeypatch.setattr(contamination, "BLOCK_WORDS", 20)
    monkeypatch.setattr(contamination, "PAIRS_AT_ONCE", 50)
    assert Counter(map(tuple, contamination.contamination_report(docs, probes).collect())) == want


def test_matches_are_reported_in_full_length(spark):
    passage = [f"w{i}" for i in range(25)]
    docs = spark.createDataFrame([(1, " ".join(["before", *passage[3:20], "after", *passage[:12]]))], "doc_id long, text string")
    items = spark.createDataFrame([("quiz", " ".join(passage))], "item_id string, text string")
    found = contamination.verbatim_matches(docs, items).first()
    assert [tuple(m) for m in found.matches] == [(1, 18, "quiz", 3), (19, 31, "quiz", 0)]


def test_suffix_array_orders_all_suffixes():
    rng = np.random.default_rng(1)
    text = rng.integers(0, 3, 300).astype(np.int32)
    order = contamination.suffix_array(text, 300)
    assert order.tolist() == sorted(range(300), key=lambda i: text[i:].tolist())


def test_ranking_equals_scoring_every_document(spark, rows, items, monkeypatch):
    docs = [(r[0], Counter(words(r[4]))) for r in rows]
    docs = [(i, c, sum(c.values())) for i, c in docs if c]
    n, total, df = len(docs), sum(d[2] for d in docs), Counter(t for _, c, _ in docs for t in c)
    terms = defaultdict(set)
    for item, text in items:
        terms[item] |= set(words(text))
    want = Counter()
    for item, own in terms.items():
        scored = []
        for doc_id, c, size in docs:
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
                        * (10 ** 9 * c[t] // (1000 * c[t] + 20 * (50 + 50 * size * n // total))) for t in own if t in c)
            if score > 0:
                scored.append((-score, doc_id is not None, doc_id or 0, doc_id))
        for rank, (score, _, _, doc_id) in enumerate(sorted(scored)[:9], 1):
            want[item, rank, doc_id, -score] += 1
    table, probes = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(*i, 5) for i in items], ITEMS)
    monkeypatch.setattr(ranking, "SHARD", 40)
    assert Counter(map(tuple, ranking.rank_documents(table, probes, 9).collect())) == want
    monkeypatch.setattr(ranking, "BUNDLE", 3)
    monkeypatch.setattr(ranking, "BLOCK_WORDS", 50)
    assert Counter(map(tuple, ranking.rank_documents(table, probes, 9).collect())) == want


def plain_tree(nodes):
    paths, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, p in enumerate(place):
            run = nodes[p // 8 * 8:p // 8 * 8 + 8]
            paths[i].append(("".join(run[:p % 8]), "".join(run[p % 8 + 1:])))
            place[i] = p // 8
        nodes = [sha(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], paths


def test_proofs_equal_a_tree_built_in_order(spark, rows):
    def leaf(row, text):
        return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (*row[:4], text)))

    groups = defaultdict(list)
    for row in rows:
        lower = None if row[4] is None else re.sub("[A-Z]", lambda m: m[0].lower(), row[4])
        altered = row[0] is not None and zlib.crc32(str(row[0]).encode()) % 3 == 0
        groups[row[2]].append((-(1 << 63) if row[0] is None else row[0], leaf(row, row[4]), row[0], leaf(row, lower) if altered else None))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [plain_tree([leaf for _, leaf, *_ in sorted(groups[g], key=lambda r: r[:2])]) for g in names]
    root, above = plain_tree([top for top, _ in trees])
    want = Counter()
    for name, (top, paths), rest in zip(names, trees, above, strict=True):
        for (_, own, doc_id, altered), path in zip(sorted(groups[name], key=lambda r: r[:2]), paths, strict=True):
            node = altered or own
            for left, right in path + rest:
                node = sha(left, node, right)
            want[doc_id, own, top, root, sha(*(a + b for a, b in path + rest)), node, node == root] += 1
    docs = spark.createDataFrame(rows, SCHEMA)
    assert Counter(map(tuple, manifest.manifest_report(docs).collect())) == want


def test_places_follow_ids_of_any_size(spark):
    ids = sorted({s * (1 << b) + d for b in range(0, 63, 3) for s in (-1, 1) for d in (0, 1, 5)} - {-(1 << 63)})
    leaves = spark.createDataFrame([("g", i, str(i)) for i in ids], "tree string, id long, digest string")
    assert [int(r.digest) for r in manifest.place_leaves(leaves).orderBy("place").collect()] == ids


def test_tables_without_rows(spark):
    docs, items = without_text(spark)
    one = spark.createDataFrame([(1, "s", "en", 1, "a b c", "", 0, 0)], SCHEMA)
    assert contamination.contamination_report(docs, items).count() == 0
    assert [tuple(r)[:4] for r in contamination.contamination_report(one, items).collect()] == [(1, 3, 0, 0)]
    assert ranking.rank_documents(docs, spark.createDataFrame([(1, "a", 0)], ITEMS)).count() == 0
    assert ranking.rank_documents(one, items).count() == 0
    assert manifest.manifest_report(docs).count() == 0
    alone = manifest.manifest_report(one.withColumn("n_chars", F.lit(None).cast("long"))).first()
    assert alone.leaf == alone.subroot == alone.root and alone.verified
