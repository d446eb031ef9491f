"""Secrets in texts: keys, tokens and passwords, found by regular expressions behind a trigram index.

From each rule's expression follows which strings a match must hold. Their
trigrams form a Boolean query. Texts are indexed in batches: for every trigram
that some query asks for, the list of texts that have it. A rule's expression
then runs only over the texts that satisfy its query. Rules that need no fixed
string run over every text.

Expressions work on UTF-8 bytes and name ASCII characters only, so letter case
folds as in ASCII; spans are given in code points.

Defined cases: a null or empty text has no spans. Matches of one rule do not
overlap; those of different rules may.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from re import _constants as ops
from re import _parser as parser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.llm.texts import LONG, code_points, struct

MOST_STRINGS = 64
INDEXED_BYTES = 4 << 20  # texts are indexed in batches of about this size


def exact_strings(tree: Iterator) -> set[bytes] | None:
    """All strings that a parsed expression matches, in lower case; None if they are many."""
    found = {b""}
    for op, value in tree:
        if op is ops.LITERAL:
            own = {bytes([value]).lower()}
        elif op is ops.IN and all(kind is ops.LITERAL for kind, _ in value):
            own = {bytes([sign]).lower() for _, sign in value}
        elif op is ops.SUBPATTERN:
            own = exact_strings(value[-1])
        elif op is ops.BRANCH:
            parts = [exact_strings(x) for x in value[1]]
            own = None if None in parts else set().union(*parts)
        elif op is ops.MAX_REPEAT and value[1] is not ops.MAXREPEAT and value[1] <= 4:
            once = exact_strings(value[2])
            own = None if once is None else set()
            if own is not None:
                power = {b""}
                for n in range(value[1] + 1):
                    own |= power if n >= value[0] else set()
                    power = {a + b for a in power for b in once}
        else:
            own = None
        if own is None or len(found) * len(own) > MOST_STRINGS:
            return None
        found = {a + b for a in found for b in own}
    return found


def needed_strings(tree: Iterator) -> list[set[bytes]]:
    """Sets of strings of which every match holds at least one each: one set per stretch of the expression
    whose strings are known."""
    needed: list[set[bytes]] = []
    stretch: list = []

    def close() -> None:
        if stretch and min(map(len, exact_strings(stretch) or {b""})) >= 3:
            needed.append(exact_strings(stretch))
        stretch.clear()

    for item in tree:
        if exact_strings([*stretch, item]) is not None and item[0] is not ops.MAX_REPEAT:
            stretch.append(item)
            continue
        close()
        if item[0] is ops.SUBPATTERN and exact_strings([item]) is None:
            needed += needed_strings(item[1][-1])
        elif exact_strings([item]) is not None and item[0] is not ops.MAX_REPEAT:
            stretch.append(item)
    close()
    return needed


def trigrams(text: bytes) -> list[int]:
    return [text[i] << 16 | text[i + 1] << 8 | text[i + 2] for i in range(len(text) - 2)]


@dataclass
class Rule:
    """A kind of secret: its expression, and the least length of the match or of one of its groups."""

    kind: str
    expression: bytes
    least: int = 0
    group: int = 0
    query: list[list[list[int]]] = field(init=False)  # all of: any of: all of these trigrams

    def __post_init__(self) -> None:
        self.query = [[trigrams(s) for s in sorted(strings)] for strings in needed_strings(parser.parse(self.expression))]

    def spans(self, text: bytes, compiled: re.Pattern) -> list[tuple[int, int]]:
        return [m.span() for m in compiled.finditer(text) if m.end(self.group) - m.start(self.group) >= self.least]


#: What stands between the lines of a key: white space or, in JSON and source code, escaped line breaks and the signs that
#: join strings. Header lines such as "Proc-Type: 4,ENCRYPTED" may come before the key itself.
KEY_BREAK = rb"""(?:\\++[nr]|[\s"'+,.])"""

#: In the order in which spans with the same start are listed.
RULES = (
    Rule("assign", rb"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    Rule("access", rb"AKIA[A-Z0-9]+", 20),
    Rule("hex", rb"[0-9a-f]{24,}"),
    Rule("private_key", rb"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----" + KEY_BREAK + rb"*+(?:[A-Za-z][A-Za-z0-9-]*+:[^\n\\]*+" + KEY_BREAK
         + rb"++)*+[A-Za-z0-9+/=\s\\\"',.]*+-----END [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("web_token", rb"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("hosting_token", rb"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", rb"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("url_password", rb"://[A-Za-z0-9_.-]+:[^\s/@:]{3,}@"),
)
BASE_KINDS = ("assign", "access", "hex")


class Scanner:
    """All rules with the trigrams that their queries ask for."""

    def __init__(self, rules: tuple[Rule, ...]) -> None:
        self.rules = [(r, re.compile(r.expression)) for r in rules]
        self.wanted = np.zeros(1 << 24, bool)
        for r in rules:
            for strings in r.query:
                for grams in strings:
                    self.wanted[grams] = True

    def candidates(self, texts: list[bytes]) -> list[np.ndarray]:
        """For each rule, the texts that may match it."""
        ends = np.cumsum([len(t) for t in texts])
        data = np.frombuffer(b"".join(texts).lower(), np.uint8).astype(np.uint32)
        grams = data[:-2] << 16 | data[1:-1] << 8 | data[2:] if len(data) > 2 else np.empty(0, np.uint32)
        at = np.flatnonzero(self.wanted[grams])
        owner = np.searchsorted(ends, at, "right")
        inside = at + 2 < ends[owner] if len(at) else np.empty(0, bool)
        pairs = np.unique(grams[at[inside]].astype(np.int64) * len(texts) + owner[inside])
        codes, starts = np.unique(pairs // len(texts), return_index=True)
        postings = dict(zip(codes.tolist(), np.split(pairs % len(texts), starts[1:]), strict=False))
        none = np.empty(0, np.int64)
        found = []
        for rule, _ in self.rules:
            hit = np.ones(len(texts), bool)
            for strings in rule.query:
                any_of = np.zeros(len(texts), bool)
                for needed in strings:
                    all_of = np.zeros(len(texts), np.int64)
                    for gram in set(needed):
                        all_of[postings.get(gram, none)] += 1
                    any_of |= all_of == len(set(needed))
                hit &= any_of
            found.append(np.flatnonzero(hit))
        return found

    def scan(self, texts: list[bytes]) -> list[list[tuple[str, int, int]]]:
        """Spans (kind, start, end) of each text in code points, by start and then by rule."""
        found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        for k, ((rule, compiled), able) in enumerate(zip(self.rules, self.candidates(texts), strict=True)):
            for i in able.tolist():
                found[i] += [(a, k, b) for a, b in rule.spans(texts[i], compiled)]
        placed = []
        for text, spans in zip(texts, found, strict=True):
            at = code_points(text, [place for a, _, b in spans for place in (a, b)])
            placed.append([(self.rules[k][0].kind, at[a], at[b]) for a, k, b in sorted(spans)])
        return placed


SPANS = T.ArrayType(struct(kind=T.StringType(), start=LONG, end=LONG))


def batches_of(texts: list[bytes]) -> Iterator[list[bytes]]:
    held: list[bytes] = []
    size = 0
    for text in texts:
        held.append(text)
        size += len(text)
        if size >= INDEXED_BYTES:
            yield held
            held, size = [], 0
    if held:
        yield held


def secret_spans(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Column of the spans (kind, start, end) that hold secrets."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    @F.arrow_udf(SPANS)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = Scanner(rules)
        for batch in batches:
            texts = [t or b"" for t in batch.cast(pa.large_binary()).to_pylist()]
            yield pa.array([[{"kind": k, "start": a, "end": b} for k, a, b in spans]
                            for part in batches_of(texts) for spans in scanner.scan(part)], kind)

    return find(text)


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts of the basic kinds, a digest of their spans, and all spans of every document."""
    found = docs.select("doc_id", secret_spans(docs["text"]).alias("s"))

    def of_kinds(*kinds: str) -> Column:
        return F.filter("s", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(of_kinds(*BASE_KINDS)), 256).alias("base_sha256"),
                        listed(F.col("s")).alias("spans"))


def mask_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """The documents with every secret in ``text`` replaced by ``mask``; ``n_chars``, if there, follows."""
    @F.arrow_udf(T.StringType())
    def cover(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = Scanner(RULES)
        for batch in batches:
            texts = batch.cast(pa.large_binary()).to_pylist()
            spans = [s for part in batches_of([t or b"" for t in texts]) for s in scanner.scan(part)]
            yield pa.array([covered(t, s, mask) for t, s in zip(texts, spans, strict=True)], pa.string())

    clean = docs.withColumn("text", cover("text"))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean


def covered(text: bytes | None, spans: list[tuple[str, int, int]], mask: str) -> str | None:
    """A text with its spans, merged where they overlap, replaced by the mask."""
    if text is None:
        return None
    whole = text.decode("utf-8", "replace")
    out, at = [], 0
    for _, start, end in spans:
        if start >= at:
            out += [whole[at:start], mask]
        at = max(at, end)
    return "".join([*out, whole[at:]])
