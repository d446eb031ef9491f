"""Encoding, scoring, vector search and archives, each against a plain version or a round trip."""

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickerlake.llm import archives, graph, lexicon, queries, topk


def test_encoding_equals_the_tokenizers_library(spark):
    definition = queries.tokenizer("word_bpe_49k.json")
    exact = Tokenizer.from_str(definition)
    texts = ["The quick brown fox, it's 42!", "İstanbul ΑΣ ΌΣΟΣ a\x1cb\x85c d​e DON'T <|endoftext|>x½ ٣٤ é ☃ \U0001F600", None, "",
             "x" * 3000, " \n", "Å Ǆ ß ẞ", "The quick brown fox, it's 42!"]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, e string")
    for r in lexicon.encoding_report(docs, definition).collect():
        ids = exact.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        decoded = exact.decode(ids, skip_special_tokens=False)
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (
            len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest())
    assert lexicon.encoding_report(docs.limit(0), definition).count() == 0


def test_automaton_finds_its_words_and_shares_endings():
    rng = random.Random(1)
    words = sorted({("".join(rng.choice("abc") for _ in range(rng.randint(1, 7)))).encode() for _ in range(500)})
    outputs = [[i, i + 1] for i in range(len(words))]
    automaton = lexicon.Automaton.mapped(lexicon.Automaton.build(words, outputs))
    other = [w + b"z" for w in words] + [b"", b"q", b"a" * 50]
    assert automaton.find(words + other).tolist() == [*range(len(words)), *[-1] * len(other)]
    assert [automaton.output(i).tolist() for i in range(len(words))] == outputs
    assert len(automaton.edges) < sum(map(len, words)) / 2


def counted(pieces, contexts, slots):
    counts = np.zeros((contexts, slots, 2), np.float32)
    for bits in pieces:
        for table, own in zip(counts, bits.slots, strict=True):
            np.add.at(table, (own, bits.value), 1)
    return counts


def test_nearest_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in rng.normal(size=8) * (1 + i % 3)], "clash") for i in range(700)]
    rows += [(i, rows[50][1], "") for i in range(700, 1000)]  # one vector many times
    odd = [(1000, None, ""), (1050, [1.0, None] * 4, ""), (1100, [float("nan")] * 8, ""), (1150, [float("inf")] * 8, ""), (1200, [1.0, 2.0], ""),
           (1201, [3.0, 1.0], ""), (None, [1.0] * 8, "")]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score string").repartition(5)
    got = {}
    for r in topk.top_k(vectors, F.expr("vec_id % 50 = 0")).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    whole = {i: np.floor(256 * np.array(v)).astype(np.int64) for i, v, _ in rows}
    for q in range(0, 1000, 50):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        assert sorted(got.pop(q)) == [(k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert got == {1200: [(1, 1201, 256 * 768 + 512 * 256)]}
    assert topk.top_k(vectors.limit(0), F.lit(True)).count() == 0


def test_tree_leaves_most_pairs_of_clustered_vectors_out():
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(60, 32))
    data = np.floor(256 * (centres[rng.integers(0, 60, 6000)] + 0.1 * rng.normal(size=(6000, 32))))
    ids = np.arange(6000)
    search = topk.Search(ids[::20], data[::20], 5)
    for part in (slice(0, 3500), slice(3500, 6000)):
        search.add(ids[part], data[part])
    scores = data[::20] @ data.T
    scores[np.arange(300), ids[::20]] = -np.inf
    want = {(q * 20, int(i), int(scores[q, i])) for q in range(300) for i in np.lexsort((ids, -scores[q]))[:5]}
    assert set(search.results()) == want
    assert search.compared < scores.size / 4


def test_repeated_query_rows_return_one_ranking(spark):
    rows = [(0, [1.0, 2.0])] * 3 + [(i, [float(i), 1.0]) for i in range(1, 9)]
    got = topk.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.expr("vec_id = 0")).collect()
    assert sorted((r["rank"], r.vec_id) for r in got) == [(1, 8), (2, 7), (3, 6), (4, 5), (5, 4)]


def test_huge_components_are_exact(spark):
    rows = [(0, [1e6, 3.0]), (1, [2e6, 5.0]), (2, [2e6, 5.00390625])]
    got = topk.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.expr("vec_id = 0")).collect()

    def score(a, b):
        return sum(int(256 * x) * int(256 * y) for x, y in zip(a, b, strict=True))

    assert [(r.vec_id, r.score) for r in sorted(got, key=lambda r: r.rank)] == [(2, score(rows[0][1], rows[2][1])), (1, score(rows[0][1], rows[1][1]))]


def test_archives_give_back_every_page(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archives, "BLOCK", 7)
    long = "<p>é same payload</p>" * 20
    rows = [(i, f"https://www.site{i % 5}.example.org/a/{i}?q=1#top", f"<html>{i}" + "x" * i, "clash") for i in range(1, 120)]
    rows += [(200, "http://b.example/", long, ""), (150, "http://b.example/", long, ""), (300, None, long, ""), (301, "not a url\n", None, ""),
             (302, "http://[bad", "", ""), (303, "http://c.example/", "short", ""), (304, "http://c.example/", "short", ""),
             (None, "http://d.example/", long, ""), (305, "http://e.example/", "twice", ""), (305, "http://e.example/", "twice", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, refers_to string").repartition(4)
    got = sorted((tuple(r) for r in archives.archive_pages(pages, f"file://{tmp_path}/store").collect()), key=str)
    first = {200: 150, 300: 150}
    want = sorted(((i, len((h or "").encode()), hashlib.sha256((h or "").encode()).hexdigest(), "revisit" if i in first else "response", first.get(i))
                   for i, _, h, _ in rows), key=str)
    assert got == want
    assert archives.archive_pages(pages.limit(0), f"file://{tmp_path}/none").count() == 0


def test_url_keys_put_sites_together():
    assert archives.url_key("HTTPS://www.News.Example.com:8080/a/b/?x=1#frag", "r") == "com,example,news:8080)/a/b?x=1"
    assert archives.url_key("http://[bad", "r") == "http://[bad"
    assert archives.url_key(None, "urn:page:3") == "urn:page:3"


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(300)] + [(1000, 1001), (1001, 1000), (5000, 5000)]
    roots = {r.node: r.root for r in graph.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert len({roots[i] for i in range(301)}) == 1
    assert roots[1000] == roots[1001] != roots[0]
