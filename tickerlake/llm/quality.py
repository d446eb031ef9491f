"""Quality rules for documents: simple text rules and an n-gram perplexity band per language.

The language model is a modified Kneser-Ney model over four-symbol windows.
Spark counts the windows of every text; the model keeps them as sorted arrays
of packed windows with their log probabilities. A text's perplexity is taken
per word, as usual, and a text outside its language's band is rejected: above
it is noise, such as words hung with signs or set between bars; below it is
stuttering. Signs that stand alone are no words here: they are easily predicted
and would make a text look fluent if they counted. The band's
middle is the perplexity of the whole corpus in that language, which follows
from the window counts alone, so it needs no further pass. The band is wider
for short texts, whose perplexity is less certain.

Symbols are bytes folded into 64 classes, so a window packs into 24 bits and a
language's model never exceeds 2**24 entries, however large the corpus is.

Defined cases: a null or empty text has no words and fails the basic rules; a
null language is a language of its own; a text too short for one window is
judged by the basic rules alone.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.llm.texts import LONG, columns_of, struct

ORDER = 4
BITS = 6
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"

RULES = struct(n_words=LONG, word_chars=LONG, n_symbols=LONG, n_dup_lines=LONG, n_repeat_words=LONG,
               base_failed=T.BooleanType(), log_perplexity=T.DoubleType(), kept=T.BooleanType())


def _symbol_classes() -> np.ndarray:
    """Letters each have a class; digits, white space, other ASCII and other bytes share the rest."""
    classes = np.empty(256, np.uint32)
    for b in range(256):
        if chr(b).isascii() and chr(b).isalpha():
            classes[b] = (b & 31) - 1 + 26 * (b < 97)
        elif 48 <= b < 58:
            classes[b] = 52
        elif b <= 32:
            classes[b] = 53
        else:
            classes[b] = (54 if b < 128 else 59) + b % 5
    return classes


CLASSES = _symbol_classes()
BLANK = CLASSES[32]
SIGNS = bytes(b for b in range(33, 127) if not chr(b).isalnum())
IS_SIGN = np.isin(np.arange(1 << BITS), CLASSES[list(SIGNS)])


def windows(text: bytes) -> np.ndarray:
    """Packed four-symbol windows of a text, white space folded to single blanks."""
    s = CLASSES[np.frombuffer(b" ".join(text.split()), np.uint8)]
    n = len(s) - ORDER + 1
    if n <= 0:
        return np.empty(0, np.uint32)
    packed = s[:n].copy()
    for k in range(1, ORDER):
        packed <<= np.uint32(BITS)
        packed |= s[k:k + n]
    return packed


def count_windows(docs: DataFrame) -> DataFrame:
    """(lang, window, n) over every text; each task sums its own counts first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str | None, np.ndarray] = {}
        for batch in batches:
            found: dict[str | None, list[np.ndarray]] = {}
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.large_binary()), strict=True):
                if text.is_valid:
                    found.setdefault(lang, []).append(windows(text.as_buffer().to_pybytes()))
            for lang, parts in found.items():
                keys, n = np.unique(np.concatenate(parts), return_counts=True)
                if lang in totals:
                    old_keys, old_n = totals[lang]
                    merged, place = np.unique(np.concatenate([old_keys, keys]), return_inverse=True)
                    keys, n = merged, np.bincount(place, np.concatenate([old_n, n])).astype(np.int64)
                totals[lang] = keys, n
        for lang, (keys, n) in totals.items():
            for i in range(0, len(keys), 100_000):
                part = slice(i, i + 100_000)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(keys[part]), pa.string()), pa.array(keys[part].astype(np.int32)),
                     pa.array(n[part].astype(np.int64))], names=["lang", "window", "n"])

    return (docs.select("lang", "text").mapInArrow(count, "lang string, window int, n long")
            .groupBy("lang", "window").agg(F.sum("n").alias("n")))


def _discounts(counts: np.ndarray) -> np.ndarray:
    """Modified Kneser-Ney discounts for counts 0, 1, 2 and 3 or more."""
    n = [float(np.count_nonzero(counts == k)) for k in range(1, 5)]
    if min(n) == 0:
        return np.array([0, 0.5, 0.5, 0.5])
    y = n[0] / (n[0] + 2 * n[1])
    d = [k - (k + 1) * y * n[k] / n[k - 1] for k in (1, 2, 3)]
    return np.array([0.0, *(min(max(x, 0.05), k) for k, x in enumerate(d, 1))])


@dataclass
class Level:
    """One order of the model: sorted windows with log probabilities, sorted contexts with back-off weights."""

    keys: np.ndarray
    log_prob: np.ndarray
    contexts: np.ndarray
    backoff: np.ndarray


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of ``wanted`` in the sorted ``keys``, and which of them are there."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass
class LanguageModel:
    """Kneser-Ney model of one language with the log perplexity per word of its whole corpus."""

    levels: list[Level]  # from the longest windows to single symbols
    log_perplexity: float

    @classmethod
    def fit(cls, keys: np.ndarray, counts: np.ndarray) -> LanguageModel:
        """``keys``: sorted distinct windows of the highest order; ``counts``: how often each occurs."""
        tables = [(keys, counts)]
        for order in range(ORDER - 1, 0, -1):  # lower orders count in how many distinct windows they end
            tables.append(np.unique(tables[-1][0] & np.uint32((1 << BITS * order) - 1), return_counts=True))
        levels: list[Level] = []
        lower: np.ndarray | None = None
        for k, c in reversed(tables):
            contexts, place = np.unique(k >> np.uint32(BITS), return_inverse=True)
            total = np.bincount(place, c)
            cut = _discounts(c)[np.minimum(c, 3)]
            weight = np.bincount(place, cut) / total
            if lower is None:
                below = np.full(len(k), 1.0 / (1 << BITS))
            else:
                suffix = k & np.uint32((1 << BITS * len(levels)) - 1)
                below = lower[np.searchsorted(levels[0].keys, suffix)]
            lower = (c - cut) / total[place] + weight[place] * below
            levels.insert(0, Level(k, np.log(lower).astype(np.float32), contexts, np.log(weight).astype(np.float32)))
        # A word ends at a blank, unless only one or two signs stand between that and the blank before.
        a, b, c, last = (keys >> np.uint32(BITS * k) & np.uint32((1 << BITS) - 1) for k in range(ORDER - 1, -1, -1))
        alone = IS_SIGN[c] & ((b == BLANK) | IS_SIGN[b] & (a == BLANK))
        words = counts[(last == BLANK) & ~alone].sum()
        return cls(levels, float(-(levels[0].log_prob @ counts.astype(np.float64)) / max(words, 1)))

    def log_probs(self, wanted: np.ndarray, depth: int = 0) -> np.ndarray:
        """Natural log probability of each window's last symbol after the symbols before it."""
        if depth == ORDER:
            return np.full(len(wanted), -BITS * math.log(2))
        level = self.levels[depth]
        at, known = _find(level.keys, wanted)
        found = level.log_prob[at].astype(np.float64)
        if not known.all():
            rest = wanted[~known]
            where, has = _find(level.contexts, rest >> np.uint32(BITS))
            shorter = rest & np.uint32((1 << BITS * (ORDER - 1 - depth)) - 1)
            found[~known] = np.where(has, level.backoff[where], 0) + self.log_probs(shorter, depth + 1)
        return found


def fit_models(docs: DataFrame) -> dict[str | None, LanguageModel]:
    """One model per language over all texts. What reaches the driver is the window table,
    at most 2**24 rows per language whatever the size of the corpus."""
    table = count_windows(docs).toArrow()
    langs = table["lang"].combine_chunks().dictionary_encode(null_encoding="encode")
    code, window = langs.indices.to_numpy(), table["window"].to_numpy().astype(np.uint32)
    counts = table["n"].to_numpy()
    models = {}
    for i, lang in enumerate(langs.dictionary.to_pylist()):
        own = np.flatnonzero(code == i)
        own = own[np.argsort(window[own])]
        models[lang] = LanguageModel.fit(window[own], counts[own])
    return models


def repeated_words(words: list[bytes], size: int = REPEAT_WINDOW) -> int:
    """Words that lie in a window of ``size`` words found twice or more in the text."""
    n = len(words) - size + 1
    if n < 2:
        return 0
    ids: dict[bytes, int] = {}
    codes = np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.int64, len(words))
    if len(ids) == len(words):
        return 0
    # Rank the windows of 1, 2, 4, ... words; equal ranks mean equal windows, so nothing is hashed.
    span = 1
    while span < size:
        step = min(span, size - span)
        pairs = codes[:len(codes) - step] * (codes.max() + 1) + codes[step:]
        codes = np.unique(pairs, return_inverse=True)[1]
        span += step
    again = np.bincount(codes)[codes] > 1
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:n] += again
    edges[size:size + n] -= again
    return int(np.count_nonzero(np.cumsum(edges)))


def text_rules(text: bytes) -> tuple[int, int, int, int, int, bool]:
    """Counts of the basic rules and whether the text fails them."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    repeated = repeated_words(words)
    return (len(words), len(b"".join(words).decode("utf-8", "replace")), len(text) - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated,
            len(words) < MIN_WORDS or 100 * repeated > MAX_REPEAT_PERCENT * len(words))


def quality_rules(docs: DataFrame, upper: float = 0.2, lower: float = 0.2, short: float = 2.2) -> Column:
    """Column of rule results for ``docs.text`` in ``docs.lang``, with the models fitted on ``docs``.

    A text is kept when its log perplexity lies at most the share ``upper``
    above and ``lower`` below that of its language, both widened by ``short``
    over the square root of its number of words, signs that stand alone aside.
    """
    models = docs.sparkSession.sparkContext.broadcast(fit_models(docs))

    @F.arrow_udf(RULES)
    def judge(langs: pa.Array, texts: pa.Array) -> pa.Array:
        rows = []
        for lang, value in zip(langs.to_pylist(), texts.cast(pa.large_binary()), strict=True):
            text = value.as_buffer().to_pybytes() if value.is_valid else b""
            rules = text_rules(text)
            wanted = windows(text)
            own, kept = None, not rules[-1]
            if len(wanted):
                model = models.value[lang]
                words = max(len(text.translate(None, SIGNS).split()), 1)
                own = float(-model.log_probs(wanted).sum() / words)
                slack = short / math.sqrt(words)
                kept = kept and -lower - slack <= own / model.log_perplexity - 1 <= upper + slack
            rows.append((*rules, own, kept))
        return columns_of(rows, RULES)

    return judge(docs["lang"], docs["text"])


def quality_report(docs: DataFrame) -> DataFrame:
    """Rule counts and verdict of every document: doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, and the log perplexity per word."""
    found = docs.select("doc_id", quality_rules(docs).alias("r"))
    return found.select("doc_id", *(F.col(f"r.{c}") for c in (*RULES.names[:6], "kept", "log_perplexity")))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass the rules, with their columns as they were."""
    return docs.where(quality_rules(docs)["kept"])
