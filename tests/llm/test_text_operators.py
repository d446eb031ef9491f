"""Text operators against plain versions of the same rules, on small invented texts with odd rows."""

import os
import random
import re
import string

import pytest

from tickerlake.llm import licences, packing, quality, queries, secrets, simhash, toxicity

SCHEMA = "doc_id long, text string, lang string, r int, start string, component_id long"
SPACES = re.compile(r"[^\x20\x09-\x0D]+")

def prose(rng, n):
    """Invented prose of n words."""
    words = ["the", "river", "runs", "past", "old", "houses", "and", "quiet", "fields", "of", "barley", "where", "larks", "sing"]
    return " ".join(rng.choice(words) + ("." if i % 9 == 8 else "") for i in range(n))

@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    texts = [prose(rng, n) for n in (5, 20, 40, 80, 200, 60, 60, 3000)]
    texts += [None, "", " \n\t ", "a" * 5000, " x y \x1c z é ß 漢字", texts[3], texts[3], "one two", "line here\nline here\n\nother"]
    return [(i, t, (None, "en", "fr")[i % 3], i, "clash", 7) for i, t in enumerate(texts)] + [(None, "no id at all", "en", 1, None, 1)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_quality_counts_match_plain_rules(docs, rows):
    def plain(text):
        words = SPACES.findall(text or "")
        lines = [x for x in (text or "").split("\n") if SPACES.search(x)]
        grams = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        repeated = {i + k for i, g in enumerate(grams) if grams.count(g) > 1 for k in range(8)}
        return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated))

    got = {r[0]: tuple(r[1:8]) for r in quality.quality_report(docs.where("length(text) < 9000 or text is null")).collect()}
    for doc_id, text, *_ in rows:
        if doc_id in got:
            counts = plain(text)
            failed = counts[0] < 20 or 100 * counts[4] > 30 * counts[0]
            assert got[doc_id][:6] == (*counts, failed)
            assert not (failed and got[doc_id][6])


def test_quality_rejects_noise_and_keeps_prose(spark):
    rng = random.Random(1)
    good = [(i, " ".join("".join(rng.choice(("ba", "ne", "lo", "ri", "su")) for _ in range(rng.randint(1, 3))) for _ in range(150)))
            for i in range(200)]
    bad = [(1000 + i, " ".join("".join(rng.choice(string.ascii_letters + "#$%") for _ in range(12)) for _ in range(150))) for i in range(5)]
    docs = spark.createDataFrame([(*r, "en", "x") for r in good + bad], "doc_id long, text string, lang string, source string")
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(range(200))


def test_quality_rejects_words_between_bars(spark):
    """Bars are no words, so they don't make a text look more fluent; the texts are made up for the test."""
    rng = random.Random(8)
    texts = [["".join(rng.choice(("ba", "ne", "lo", "ri", "su")) for _ in range(rng.randint(1, 3))) for _ in range(150)] for _ in range(210)]
    rows = [(i, (" " if i < 200 else " | ").join(words), "en") for i, words in enumerate(texts)]
    kept = quality.keep_good(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert {r.doc_id for r in kept.collect()} == set(range(200))


def test_language_model_sums_to_one():
    import numpy as np

    keys, counts = np.unique(quality.windows(prose(random.Random(2), 500).encode()), return_counts=True)
    model = quality.LanguageModel.fit(keys, counts)
    for context in (keys[0] >> 6, np.uint32(0), keys[-1] >> 6):
        every = (np.uint32(context) << np.uint32(6)) | np.arange(64, dtype=np.uint32)
        assert abs(np.exp(model.log_probs(every)).sum() - 1) < 1e-4


def test_toxicity_learns_from_labels(spark):
    """The marked words are harmless stand-ins for insults."""
    rng = random.Random(3)
    rows, labels = [], []
    for i in range(600):
        toxic = i % 5 == 0
        rows.append((i, prose(rng, 60) + (" Grumbold!" if toxic else ""), "clash"))
        if i < 400:
            labels.append((i, int(i % 7 > 0), int(toxic) if i % 50 else None))
    rows += [(600, None, ""), (601, "", ""), (None, "GRUMBOLD " * 3, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, p string")
    truth = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = {r.doc_id: r.toxic for r in toxicity.toxicity_report(docs, truth).collect()}
    assert all(got[i] == (i % 5 == 0) for i in range(600)) and got[None] and not got[600] and not got[601]
    kept = toxicity.drop_toxic(docs, truth)
    assert kept.columns == docs.columns and kept.count() == 482
    assert toxicity.toxicity_report(docs, truth.limit(0)).count() == 603


def test_fingerprints_and_groups_match_all_pairs(spark, docs):
    import xxhash

    rng = random.Random(5)
    base = prose(rng, 400).split()
    rows = [(i, " ".join(w if rng.random() > 0.01 else "changed" for w in base)) for i in range(100, 180)]
    both = docs.select("doc_id", "text", "component_id").unionByName(
        spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, component_id long"))

    def plain(text):
        words = SPACES.findall((text or "").translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase)))
        grams = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    want = [(r.doc_id, plain(r.text)) for r in both.collect()]
    group = {f: f for _, f in want}

    def root(x):
        while group[x] != x:
            x = group[x]
        return x

    prints = sorted(group)
    for a in prints:
        for b in prints:
            if a < b and (a ^ b).bit_count() <= 2:
                group[root(a)] = root(b)
    smallest = {}
    for i, f in want:
        if i is not None:
            smallest[root(f)] = min(i, smallest.get(root(f), i))
    got = sorted((r.doc_id if r.doc_id is not None else -1, r.fingerprint, r.component_id) for r in simhash.near_duplicate_report(both).collect())
    assert got == sorted((-1 if i is None else i, f"{f:016x}", smallest.get(root(f))) for i, f in want)
    kept = simhash.drop_near_duplicates(both)
    assert kept.columns == both.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(smallest.values())


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    """Repeated ids, missing ids, and two texts that share an id of which one is a copy."""
    rng = random.Random(12)
    a, b, c, d = (" ".join(str(rng.randint(0, 999)) for _ in range(80)) for _ in range(4))
    rows = [(1, a), (1, a), (2, b), (3, b), (3, c), (None, a), (None, d), (None, d)]
    kept = simhash.drop_near_duplicates(spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, _row int"))
    assert kept.columns == ["doc_id", "text", "_row"]
    assert sorted(((r.doc_id or 0), r.text) for r in kept.collect()) == sorted([(1, a), (2, b), (3, c), (0, d)])


def test_index_finds_every_link_in_dense_runs():
    import numpy as np

    rng = np.random.default_rng(0)
    prints = np.unique(np.concatenate([np.uint64(7 << 40) ^ (np.uint64(1) << rng.integers(0, 20, 3000, dtype=np.uint64))
                                       ^ (np.uint64(1) << rng.integers(0, 20, 3000, dtype=np.uint64)),
                                       rng.integers(0, 1 << 62, 3000, dtype=np.uint64)]))
    prints = prints[np.argsort(simhash.gray_rank(prints))]
    root = simhash.neighbours(prints, np.full(len(prints), len(prints)), block=64)
    for i in range(len(prints)):
        near = np.flatnonzero(np.bitwise_count(prints ^ prints[i]) <= 2)
        assert len(set(root[near])) == 1


def secret_text(rng):
    """Made-up credentials among words; none is real."""
    parts = ["password = 'abc123xyz'", "API-KEY: short", "token==abcdefgh", "secret=token:abcdefgh", "AKIA" + "Z9" * 9, "AKIA12", "dead" * 7,
             "é漢", "ghp_" + "a1" * 20, "passwd:\"x\"", "apikey=AKIA" + "Q" * 20, "http://u:pw123@h", "Tokenſ=abcdefgh", "K", "api_key : k+/=_.-"]
    return " ".join(rng.choice(parts) for _ in range(rng.randint(0, 12)))


def test_secrets_match_plain_scan(spark):
    rng = random.Random(6)
    rows = [(i, secret_text(rng), i) for i in range(300)] + [(300, None, 1), (301, "", 2), (None, "dead" * 9, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars int")
    assign = re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")

    def plain(text):
        found = [(m.start(), 0, f"assign:{m.start()}:{m.end()}") for m in assign.finditer(text) if len(m[2]) >= 6]
        found += [(m.start(), 1, f"access:{m.start()}:{m.end()}") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        found += [(m.start(), 2, f"hex:{m.start()}:{m.end()}") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        return [x for *_, x in sorted(found)]

    for r in secrets.secret_report(docs).collect():
        text = next(t for i, t, _ in rows if i == r.doc_id) or ""
        assert [s for s in r.spans.split(",") if s.split(":")[0] in secrets.BASE_KINDS] == plain(text)
        assert r.n_assign + r.n_access + r.n_hex == len(plain(text))
    masked = secrets.mask_secrets(docs)
    assert masked.columns == docs.columns and masked.dtypes == docs.dtypes
    assert masked.where("text rlike '(dead){6}|AKIA[A-Z0-9]{16}'").count() == 0
    assert masked.where("n_chars <> length(text)").count() == 0


def test_spans_of_a_very_long_text():
    """Two million signs full of made-up hex keys and notices: places are counted in one walk."""
    text = ("é " + "dead" * 7 + "\n") * 60_000
    spans = secrets.Scanner(secrets.RULES).scan([text.encode()])[0]
    assert [s for s in spans if s[0] == "hex"] == [("hex", i * 31 + 2, i * 31 + 30) for i in range(60_000)]
    notice = "é Licensed under CC BY-NC 4.0.\n\n"
    found = licences.licences_in((notice * 20_000).encode())
    assert len(found) == 20_000 and found[-1][2] == len(notice) * 20_000 - 2


def test_private_keys_in_json_code_and_with_headers():
    """The keys are made up for the test; none is real."""
    begin, end, lines = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----", ["MIIE" + "aB3+" * 15, "+/Zz" * 16, "Qk1=="]
    headers = ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,0A1B2C3D4E5F", ""]
    keys = ["\n".join([begin, *lines, end]), "\\n".join([begin, *lines, end]), "\\\\n".join([begin, *lines, end]),
            "\\r\\n".join([begin, *lines, end]), "\n".join([begin, *headers, *lines, end]), "\r\n".join([begin, *headers, *lines, end]),
            "\\n".join([begin, *headers, *lines, end]), '\\n" +\n    "'.join([begin, *headers, *lines, end]),
            "\\n".join([begin, *lines, end]).replace("=", "\\u003d").replace("/", "\\/")]
    texts = [f'é {{"key": "{key}\\n", "id": 1}}' for key in keys]
    for key, text, spans in zip(keys, texts, secrets.Scanner(secrets.RULES).scan([t.encode() for t in texts]), strict=True):
        assert [text[a:b] for kind, a, b in spans if kind == "private_key"] == [key]
    apart = f"{begin} (see below) {end}".encode()
    assert secrets.Scanner(secrets.RULES).scan([apart]) == [[]]


def test_rules_ask_for_trigrams_or_scan_fully():
    query = {r.kind: r.query for r in secrets.RULES}
    assert query["hex"] == []
    assert len(query["assign"][0]) == 6 and secrets.trigrams(b"password") in query["assign"][0]
    assert query["access"] == [[secrets.trigrams(b"akia")]]


def test_licences_follow_their_sentences():
    mit = "\n".join(["The MIT License", licences.SENTENCES["mit-grant"], "", licences.SENTENCES["mit-notice"]])
    text = f"Some words. {licences.SENTENCES['apache-use']}\n{licences.SENTENCES['apache-copy']} é More.\n\n{mit}"
    found = licences.licences_in(text.encode())
    assert [f[0] for f in found] == ["Apache-2.0", "MIT"]
    assert text[found[0][1]:found[0][2]].startswith("Licensed under the Apache")
    assert licences.licences_in(None) == licences.licences_in(b"") == licences.licences_in(b"no licence here.") == []


def test_numbered_conditions_belong_to_their_licence():
    text = "\n\n".join([
        "Copyright (c) 2020, The Authors. All rights reserved.", licences.SENTENCES["bsd-redistribution"],
        "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
        "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
        "disclaimer in the documentation and/or other materials provided with the distribution.",
        "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
        "derived from this software without specific prior written permission."])
    assert [f[0] for f in licences.licences_in(text.encode())] == ["BSD-3-Clause"]
    assert [f[0] for f in licences.licences_in(text.partition("3. ")[0].encode())] == ["BSD-2-Clause"]


@pytest.mark.parametrize("names", [
    "Neither the name of Example Inc. nor the names of its contributors may be used to endorse or promote products derived from this "
    "software without specific prior written permission.",
    "The name of the author may not be used to endorse or promote products derived from this software without specific prior written "
    "permission."])
def test_other_wordings_of_the_third_condition(names):
    text = f"{licences.SENTENCES['bsd-redistribution']}\n\n1. Keep the notice.\n2. Keep the disclaimer.\n3. {names}\n"
    assert [f[0] for f in licences.licences_in(text.encode())] == ["BSD-3-Clause"]


@pytest.mark.parametrize(("text", "stated"), [
    ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"]),
    ("All rights reserved.", [licences.RESERVED]),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License. To view a copy of this license, "
     "visit http://creativecommons.org/licenses/by-sa/3.0/ or send a letter.", ["CC-BY-SA-3.0"]),
    ("This program is free software; you can redistribute it and/or\nmodify it under the terms of the GNU General Public License\nas "
     "published by the Free Software Foundation; either version 2\nof the License, or (at your option) any later version.",
     ["GPL-2.0-or-later"]),
    ("It is free software: you can redistribute it and/or modify it under the terms of version 3 of the GNU Affero General Public "
     "License.", ["AGPL-3.0-only"]),
    ("# SPDX-License-Identifier: LGPL-2.1+", ["LGPL-2.1-or-later"]),
    ("This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy", ["MPL-2.0"]),
    ("Dual-licensed under the MIT license or Apache-2.0.", ["MIT", "Apache-2.0"]),
    (f"ISC License\n\nCopyright 2020 A. Author\n\n{licences.SENTENCES['isc-grant']}", ["ISC"]),
    ("Released under CC0.\n\nThis is free and unencumbered software released into the public domain.", ["CC0-1.0", "Unlicense"]),
    ("GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n\nSome terms. You may combine it with a work licensed under version 3 of the "
     "GNU Affero General Public License.\n\nEND OF TERMS AND CONDITIONS", ["GPL-3.0-only"]),
    ("It is not licensed under the MIT License. They met under the bridge.", []),
])
def test_usual_notices_state_their_licence(text, stated):
    found = licences.licences_in(text.encode())
    assert [f[0] for f in found] == stated
    assert all(0 <= start < end <= len(text) for _, start, end in found)


def test_packing_keeps_every_id_once(spark, docs, rows):
    definition = queries.tokenizer("byte_bpe_50k.json")
    from tokenizers import Tokenizer

    exact = Tokenizer.from_str(definition)
    more = docs.unionByName(spark.createDataFrame([(500, "one <|endoftext|> two  \n ", "en", 1, "", 1), (501, "x " * 3000, "en", 1, "", 1)], SCHEMA))
    pieces = packing.pack(more.coalesce(1), definition).orderBy("sequence_id", "offset").collect()
    for doc in more.where("doc_id is not null").collect():
        own = sorted((p for p in pieces if p.doc_id == doc.doc_id), key=lambda p: p.start)
        want = [*exact.encode(doc.text or "", add_special_tokens=False).ids, 0]
        assert [i for p in own for i in p.ids] == want
        assert all(p.doc_tokens == len(want) for p in own) and own[0].start == 0
    filled = {}
    for p in pieces:
        assert p.offset == filled.get(p.sequence_id, 0)
        filled[p.sequence_id] = p.offset + p.length
    assert max(filled.values()) <= 1024
    assert sum(1024 - n for n in filled.values() if n & (n - 1)) <= 0.05 * sum(filled.values())


def test_cuts_cost_the_least():
    rng = random.Random(7)
    for _ in range(50):
        at = sorted({0, *(rng.randint(1, 60) for _ in range(14))})
        if max(b - a for a, b in zip(at, at[1:], strict=False)) > 16:
            continue
        cost = [rng.choice((0, 2, 5)) for _ in at]
        best = [0] + [10 ** 9] * (len(at) - 1)
        for j in range(1, len(at)):
            last = j == len(at) - 1  # whose padding is free
            best[j] = min(best[i] + (0 if last else 16 - (at[j] - at[i]) + cost[j]) for i in range(j) if at[j] - at[i] <= 16)
        cuts = packing.best_cuts(at, cost, 16)
        assert cuts[0] == 0 and cuts[-1] == at[-1]
        assert sum(16 - (b - a) + cost[at.index(b)] for a, b in zip(cuts, cuts[1:-1], strict=False)) == best[-1]


def test_text_operators_accept_empty_tables(spark, docs):
    none = docs.limit(0)
    assert quality.quality_report(none).count() == 0
    assert simhash.near_duplicate_report(none).count() == 0
    assert secrets.secret_report(none).count() == 0
    assert licences.licence_scan(none).count() == 0
    assert packing.pack(none, queries.tokenizer("byte_bpe_50k.json")).count() == 0


def test_odd_rows_of_the_sample_tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = queries.table(spark, folder, "documents")
    assert queries.quality_rules(spark, folder).count() == docs.count()
    assert queries.secret_scan(spark, folder).count() == docs.count()
