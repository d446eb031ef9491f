"""Toxicity by a classifier chain.

Categories are predicted one after the other by linear models over the words
of a text. Each model also gets the earlier categories' probabilities as
features. While training, those come from out-of-fold predictions, so a later
model sees earlier ones as uncertain as they will be on new texts.

The models are fitted on the driver from a bounded sample of labelled
documents (``max_labelled``); every document is scored in one pass.

Defined cases: a null or empty text has no words and gets the base rates; rows
whose label is null are left out of training; without any labelled document,
or with one class only, the probability is that class's share.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.llm.texts import per_text, struct

#: Categories in the order of the chain: name and the condition on the label table that marks them.
CATEGORIES = {"low_quality": "quality = 0", "toxic": "toxic = 1"}
FOLDS = 5

#: ASCII letters in lower case, other ASCII as blanks, bytes of other letters as they are.
_FOLD = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))


def words_in(text: bytes | None) -> set[bytes]:
    """Distinct words, without case and ASCII punctuation."""
    return set(text.translate(_FOLD).split()) if text else set()


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


@dataclass
class Rows:
    """Documents as sets of features: the features of row i are ``features[starts[i]:starts[i + 1]]``."""

    features: np.ndarray
    starts: np.ndarray
    width: int

    def sums(self, weights: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0.0], np.cumsum(weights[self.features])])
        return total[self.starts[1:]] - total[self.starts[:-1]]

    def spread(self, errors: np.ndarray) -> np.ndarray:
        return np.bincount(self.features, np.repeat(errors, np.diff(self.starts)), self.width)


@dataclass
class Linear:
    """Logistic model over word features and the log odds of earlier categories."""

    words: np.ndarray
    earlier: np.ndarray
    bias: float

    @classmethod
    def fit(cls, rows: Rows, earlier: np.ndarray, y: np.ndarray, use: np.ndarray,
            penalty: float = 1e-4, steps: int = 80, rate: float = 0.1) -> Linear:
        """Full-batch Adam on the rows marked in ``use``, from the base rate."""
        n = max(int(use.sum()), 1)
        share = (y[use].sum() + 0.5) / (n + 1)
        theta = np.zeros(rows.width + earlier.shape[1] + 1)
        theta[-1] = np.log(share / (1 - share))
        if 0 < y[use].sum() < n:
            first, second = np.zeros_like(theta), np.zeros_like(theta)
            for step in range(1, steps + 1):
                errors = np.where(use, cls._of(theta, rows).predict(rows, earlier) - y, 0.0) / n
                slope = np.concatenate([rows.spread(errors), errors @ earlier, [errors.sum()]])
                slope[:-1] += penalty * theta[:-1]
                first += 0.1 * (slope - first)
                second += 0.01 * (slope ** 2 - second)
                theta -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
        return cls._of(theta, rows)

    @classmethod
    def _of(cls, theta: np.ndarray, rows: Rows) -> Linear:
        return cls(theta[:rows.width], theta[rows.width:-1], float(theta[-1]))

    def predict(self, rows: Rows, earlier: np.ndarray) -> np.ndarray:
        return sigmoid(rows.sums(self.words) + earlier @ self.earlier + self.bias)


def log_odds(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-4, 1 - 1e-4)
    return np.log(p / (1 - p))


def fit_chain(rows: Rows, labels: np.ndarray, fold: np.ndarray) -> list[Linear]:
    """One model per column of ``labels``, each fed the out-of-fold log odds of the columns before it."""
    earlier = np.zeros((len(labels), 0))
    chain = []
    for k in range(labels.shape[1]):
        y, everything = labels[:, k], np.ones(len(labels), bool)
        chain.append(Linear.fit(rows, earlier, y, everything))
        if k + 1 < labels.shape[1]:
            held_out = np.zeros(len(y))
            for f in range(FOLDS):
                p = Linear.fit(rows, earlier, y, fold != f).predict(rows, earlier)
                held_out[fold == f] = p[fold == f]
            earlier = np.column_stack([earlier, log_odds(held_out)])
    return chain


def telling_words(rows: Rows, labels: np.ndarray, least: int, z: float) -> np.ndarray:
    """Features that occur in at least ``least`` rows and whose share of some label differs from the
    average by ``z`` standard errors or more. Chance words would add up to noise in long texts."""
    n = np.bincount(rows.features, minlength=rows.width)
    keep = np.zeros(rows.width, bool)
    for y in labels.T:
        p = y.mean() if len(y) else 0.0
        hits = rows.spread(y)
        keep |= np.abs(hits - n * p) >= z * np.sqrt(n * p * (1 - p) + 1e-9)
    return np.flatnonzero(keep & (n >= least))


def sample_of(docs: DataFrame, labels: DataFrame, categories: dict[str, str], max_labelled: int
              ) -> tuple[list[bytes], Rows, np.ndarray, np.ndarray]:
    """At most ``max_labelled`` labelled documents, chosen by a hash of their id, as word sets."""
    marks = [F.expr(rule).cast("double").alias(f"_mark{i}") for i, rule in enumerate(categories.values())]
    chosen = (labels.select(F.col("doc_id").alias("_id"), *marks).dropna()
              .dropDuplicates(["_id"]).orderBy(F.xxhash64("_id"), "_id").limit(max_labelled))
    words = per_text(lambda: lambda text: (sorted(words_in(text)),), struct(words=T.ArrayType(T.BinaryType())))
    found = (docs.select(F.col("doc_id").alias("_id"), "text").join(F.broadcast(chosen), "_id")
             .select("_id", *(f"_mark{i}" for i in range(len(marks))), words("text").alias("w")))
    ids: dict[bytes, int] = {}
    features, lengths, y, keys = [], [], [], []
    for batch in found.toArrow().to_batches():
        for row in zip(*(batch.column(i).to_pylist() for i in range(batch.num_columns)), strict=True):
            own = [ids.setdefault(w, len(ids)) for w in row[-1]["words"]]
            features.append(np.array(own, np.int32))
            lengths.append(len(own))
            y.append(row[1:-1])
            keys.append(row[0])
    order = np.argsort(np.array(keys, np.int64), kind="stable")
    flat = np.concatenate([features[i] for i in order]) if len(order) else np.empty(0, np.int32)
    rows = Rows(flat, np.concatenate([[0], np.cumsum(np.array(lengths, np.int64)[order])]), len(ids))
    labels_of = np.array(y, float).reshape(len(order), len(marks))[order]
    return list(ids), rows, labels_of, np.arange(len(order)) % FOLDS


def toxicity(docs: DataFrame, labels: DataFrame, categories: dict[str, str] = CATEGORIES,
             max_labelled: int = 10_000, least: int = 10, z: float = 5.0) -> Column:
    """Column of category probabilities for ``docs.text``, a struct with one double per category."""
    names, rows, y, fold = sample_of(docs, labels, categories, max_labelled)
    kept = telling_words(rows, y, least, z)
    place = np.full(rows.width, -1, np.int64)
    place[kept] = np.arange(len(kept))
    mapped = place[rows.features]
    ends = np.concatenate([[0], np.cumsum(mapped >= 0)])[rows.starts]
    chain = fit_chain(Rows(mapped[mapped >= 0], ends, len(kept)), y, fold)
    weights = {names[w]: tuple(float(m.words[i]) for m in chain) for i, w in enumerate(kept)}
    model = docs.sparkSession.sparkContext.broadcast((weights, [(m.earlier, m.bias) for m in chain]))

    def start():
        table, rest = model.value
        known = table.keys()

        def one(text: bytes | None) -> tuple:
            found = [table[w] for w in words_in(text) & known]
            odds: list[float] = []
            out = []
            for k, (earlier, bias) in enumerate(rest):
                p = sigmoid(np.float64(bias + sum(w[k] for w in found) + sum(a * b for a, b in zip(earlier, odds, strict=True))))
                out.append(float(p))
                odds.append(float(log_odds(p)))
            return tuple(out)
        return one

    return per_text(start, struct(**{name: T.DoubleType() for name in categories}))(docs["text"])


def toxicity_report(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Category probabilities of every document and whether it is kept: doc_id, low_quality_probability,
    toxic_probability, toxic, kept."""
    scored = docs.select("doc_id", toxicity(docs, labels).alias("p"))
    toxic = F.col("p.toxic") >= threshold
    return scored.select("doc_id", F.col("p.low_quality").alias("low_quality_probability"),
                         F.col("p.toxic").alias("toxic_probability"), toxic.alias("toxic"), (~toxic).alias("kept"))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents whose toxic probability is below ``threshold``, with their columns as they were."""
    return docs.where(toxicity(docs, labels)["toxic"] < threshold)
