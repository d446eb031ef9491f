"""Byte-pair encoding with a lexicon of frequent words.

The words that occur most often in the corpus are compiled, with their token
ids, into a minimal acyclic automaton: words share their beginnings and their
endings, and the number of words passed over on the way to a word is its place
in the list of outputs. Tasks map the automaton into memory and look up a whole
batch of words in lockstep. Words that it lacks are merged exactly, pair by
pair, in the order of the vocabulary's merges, all words of a batch side by side.

The results equal those of the tokenizers library for vocabularies that
normalise by NFC and lower case, split words by the pattern below and mark word
ends, without truncation, padding or added start and end tokens.

Defined cases: a null or empty text has no tokens; names of special tokens
within a text become those tokens.
"""

from __future__ import annotations

import hashlib
import json
import mmap
import tempfile
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.llm.texts import LONG, columns_of, struct, word_counts

#: Words in the lexicon; the rest are merged one by one, with the same result.
LEXICON_WORDS = 100_000
#: Encoded words that a task keeps at hand.
CACHED_WORDS = 400_000
#: Bytes of text whose words are looked up together.
BYTES_AT_ONCE = 4_000_000
WORD_END = "</w>"
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")


def byte_sign(b: int) -> str:
    """The printable sign that stands for a byte in the vocabulary."""
    if 33 <= b < 127 or 161 <= b < 173 or b >= 174:
        return chr(b)
    return chr(256 + (b if b < 33 else b - 127 + 33 if b < 161 else 67))


SIGNS = {b: byte_sign(b) for b in range(256)}


def lower(text: str) -> str:
    """Lower case sign by sign, so that a final sigma is like any other."""
    return text.lower() if "Σ" not in text else "".join(c.lower() for c in text)


class Vocabulary:
    """Merges and ids of a word-end BPE, from its definition as JSON text."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.ids = spec["model"]["vocab"] | self.special
        names = "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))
        self.split = regex.compile(f"({names})") if names else None
        self._number_merges(spec["model"]["merges"])

    def _number_merges(self, merges: list) -> None:
        """The merges as arrays, ordered by the pair's two ids."""
        self.first = np.array([self.ids[SIGNS[b]] for b in range(256)])
        self.last = np.array([self.ids[SIGNS[b] + WORD_END] for b in range(256)])
        ranks: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, m in enumerate(merges):
            a, b = m if isinstance(m, list) else m.split(" ")
            ranks[self.ids[a], self.ids[b]] = rank, self.ids[a + b]
        table = np.array([(a << 32 | b, rank, made) for (a, b), (rank, made) in ranks.items()], np.int64).reshape(-1, 3)
        self.pairs, self.ranks, made = table[np.argsort(table[:, 0])].T.copy()
        self.none = len(merges)
        self.made = np.zeros(self.none + 1, np.int64)
        self.made[self.ranks] = made
        # First merge that uses a token: all places of a pair may be merged at once if none comes before it.
        used = np.full(max(self.ids.values()) + 1, self.none)
        for half in (self.pairs >> 32, self.pairs & 0xFFFFFFFF):
            np.minimum.at(used, half, self.ranks)
        self.at_once = used[self.made] > np.arange(self.none + 1)

    def words(self, text: str) -> list[str]:
        """Words of a text in order; special tokens stand as they are."""
        if self.split and any(name in text for name in self.special):
            return [w for part in self.split.split(text)
                    for w in ([part] if part in self.special else self.words_of_plain(part))]
        return self.words_of_plain(text)

    @staticmethod
    def words_of_plain(text: str) -> list[str]:
        return WORDS.findall(lower(text if text.isascii() else unicodedata.normalize("NFC", text)))

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair of ids, ``none`` for pairs that stay apart."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.ranks[at], self.none)

    def merge(self, words: list[bytes]) -> list[np.ndarray]:
        """Token ids of words. The pair that comes first in the vocabulary's merges is merged first, from the left."""
        found: list[np.ndarray] = [np.empty(0, np.int64)] * len(words)
        if not words or not len(self.pairs):
            return [np.append(self.first[np.frombuffer(w[:-1], np.uint8)], self.last[w[-1]]) for w in words]
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words), np.uint8)
        ends = np.cumsum(sizes) - 1
        ids = self.first[data]
        ids[ends] = self.last[data[ends]]
        word = np.repeat(np.arange(len(words)), sizes)
        rank = np.full(len(ids), self.none)
        inner = np.flatnonzero(word[:-1] == word[1:])
        rank[inner] = self._rank(ids[inner], ids[inner + 1])
        while len(ids):
            starts = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            counts = np.diff(np.append(starts, len(ids)))
            best = np.minimum.reduceat(rank, starts)
            whole = best == self.none
            for w, start, n in zip(word[starts[whole]].tolist(), starts[whole].tolist(), counts[whole].tolist(), strict=True):
                found[w] = ids[start:start + n]
            live = np.repeat(~whole, counts)
            ids, word, rank, best = ids[live], word[live], rank[live], np.repeat(best, counts)[live]
            at = np.flatnonzero(rank == best)
            if not len(at):
                break
            new = np.concatenate([[True], (at[1:] != at[:-1] + 1) | (word[at[1:]] != word[at[:-1]])])
            in_turn = np.arange(len(at)) - np.flatnonzero(new)[np.cumsum(new) - 1]
            leftmost = np.concatenate([[True], word[at[1:]] != word[at[:-1]]])
            at = at[np.where(self.at_once[rank[at]], in_turn % 2 == 0, leftmost)]  # "aaa" holds one pair "aa", not two
            ids[at] = self.made[rank[at]]
            keep = np.ones(len(ids), bool)
            keep[at + 1] = False
            at = at - np.searchsorted(at, at)  # one entry less for every merge before
            ids, word, rank = ids[keep], word[keep], rank[keep]
            near = np.concatenate([at, at[at > 0] - 1])
            same = (near + 1 < len(ids)) & (word[near] == word[np.minimum(near + 1, len(ids) - 1)])
            rank[near[~same]] = self.none
            near = near[same]
            rank[near] = self._rank(ids[near], ids[near + 1])
        return found


class Automaton:
    """A minimal acyclic automaton over sorted words, as flat arrays in one block of memory."""

    def __init__(self, block: bytes | mmap.mmap) -> None:
        sizes = np.frombuffer(block, np.int64, 6)
        parts, at = [], 48
        for n in sizes[:5].tolist():
            parts.append(np.frombuffer(block, np.int64, n, at))
            at += 8 * n
        self.edges, self.targets, self.passed, self.starts, self.outputs = parts
        self.longest = int(sizes[5])

    @classmethod
    def build(cls, words: list[bytes], outputs: list[list[int]]) -> bytes:
        """Compile sorted distinct words. States with equal continuations are made one as soon as no
        later word can extend them."""
        known: dict[tuple, int] = {}
        states: list[tuple] = []  # (accepts, ((byte, state), ...))
        path: list[tuple[bool, list]] = [(False, [])]

        def settle(depth: int, word: bytes) -> None:
            while len(path) > depth + 1:
                accepts, out = path.pop()
                state = accepts, tuple(out)
                if state not in known:
                    known[state] = len(states)
                    states.append(state)
                path[-1][1].append((word[len(path) - 1], known[state]))

        last = b""
        for word in words:
            same = next((i for i, (a, b) in enumerate(zip(last, word, strict=False)) if a != b), min(len(last), len(word)))
            settle(same, last)
            path += [(False, []) for _ in word[same:]]
            path[-1] = True, path[-1][1]
            last = word
        settle(0, last)
        states.append((path[0][0], tuple(path[0][1])))
        below = np.zeros(len(states), np.int64)  # words that each state leads to
        edges = []
        for i, (accepts, out) in enumerate(states):
            passed = int(accepts)
            for byte, target in out:
                edges.append(((len(states) - 1 - i) << 8 | byte, (len(states) - 1 - target) << 1 | states[target][0], passed))
                passed += int(below[target])
            below[i] = passed
        table = np.array(sorted(edges), np.int64).reshape(-1, 3)
        starts = np.concatenate([[0], np.cumsum([len(o) for o in outputs], dtype=np.int64)])
        flat = np.array([i for o in outputs for i in o], np.int64)
        parts = [*table.T, starts, flat]
        head = np.array([*map(len, parts), max(map(len, words), default=0)], np.int64)
        return b"".join(np.ascontiguousarray(p, np.int64).tobytes() for p in [head, *parts])

    @classmethod
    def mapped(cls, block: bytes) -> Automaton:
        """The automaton in a memory map of a file without a name, which goes when the task's process ends."""
        with tempfile.TemporaryFile() as file:
            file.write(block)
            file.flush()
            return cls(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ))

    def find(self, words: list[bytes]) -> np.ndarray:
        """Place of each word in the sorted list, -1 for unknown words."""
        found = np.full(len(words), -1, np.int64)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
        begins = np.cumsum(lengths) - lengths
        live = np.flatnonzero((lengths > 0) & (lengths <= self.longest)) if len(self.edges) else np.empty(0, np.int64)
        state, place = np.zeros(len(live), np.int64), np.zeros(len(live), np.int64)
        step = 0
        while len(live):
            key = state << 8 | data[begins[live] + step]
            at = np.minimum(np.searchsorted(self.edges, key), len(self.edges) - 1)
            on = self.edges[at] == key
            live, at, place = live[on], at[on], place[on]
            place, target = place + self.passed[at], self.targets[at]
            step += 1
            ended = lengths[live] == step
            whole = ended & (target & 1 == 1)
            found[live[whole]] = place[whole]
            live, place, state = live[~ended], place[~ended], target[~ended] >> 1
        return found

    def output(self, place: int) -> np.ndarray:
        return self.outputs[self.starts[place]:self.starts[place + 1]]


def frequent_words(docs: DataFrame, vocabulary: Vocabulary, most: int = LEXICON_WORDS) -> list[bytes]:
    """The ``most`` most frequent words of all texts, sorted."""
    counts = word_counts(docs, lambda text: vocabulary.words(text.decode("utf-8", "replace")))
    top = counts.orderBy(F.desc("n"), "word").limit(most).select("word").toArrow()
    return sorted(top["word"].to_pylist())


def compile_lexicon(words: Iterable[bytes], vocabulary: Vocabulary) -> bytes:
    words = list(words)
    special = {name.encode(): [i] for name, i in vocabulary.special.items()}
    return Automaton.build(words, [special.get(w) or ids.tolist() for w, ids in zip(words, vocabulary.merge(words), strict=True)])


class Encoder:
    """Encodes texts by the lexicon, and merges words that it lacks."""

    def __init__(self, vocabulary: Vocabulary, lexicon: Automaton) -> None:
        self.vocabulary, self.lexicon = vocabulary, lexicon
        self.names = {i: token for token, i in vocabulary.ids.items()}
        self.digits = {i: str(i) for i in self.names}
        self.ids: dict[str, str] = {}
        self.tokens: dict[str, str] = {}

    def learn(self, words: set[str]) -> None:
        """Encode words that aren't at hand yet."""
        if len(self.ids) > CACHED_WORDS:
            self.ids.clear()
            self.tokens.clear()
        new = [w for w in words if w not in self.ids]
        encoded = [w.encode("utf-8", "replace") for w in new]
        places = self.lexicon.find(encoded).tolist()
        special = self.vocabulary.special
        unknown = [i for i, place in enumerate(places) if place < 0 and new[i] not in special]
        merged = dict(zip(unknown, self.vocabulary.merge([encoded[i] for i in unknown]), strict=True))
        for i, (word, place) in enumerate(zip(new, places, strict=True)):
            ids = (self.lexicon.output(place) if place >= 0 else merged[i]).tolist() if word not in special else [special[word]]
            self.ids[word] = " ".join(map(self.digits.__getitem__, ids))
            self.tokens[word] = " ".join(map(self.names.__getitem__, ids))

    def encode(self, texts: list[bytes | None]) -> Iterator[tuple[str, str]]:
        """Ids and tokens of each text, both joined by single blanks."""
        at = 0
        while at < len(texts):
            held, size = [], 0
            while at < len(texts) and size < BYTES_AT_ONCE:
                text = texts[at] or b""
                held.append(self.vocabulary.words(text.decode("utf-8", "replace")))
                size += len(text)
                at += 1
            self.learn(set().union(*held))
            for words in held:
                yield " ".join(map(self.ids.__getitem__, words)), " ".join(map(self.tokens.__getitem__, words))


def encoding(docs: DataFrame, tokenizer: str, digests: bool = False) -> Column:
    """Column with the token ids of ``docs.text`` and the text decoded from them, or the digests of both.

    ``tokenizer`` is the definition (JSON text) of a word-end BPE.
    """
    vocabulary = Vocabulary(tokenizer)
    shared = docs.sparkSession.sparkContext.broadcast(
        (tokenizer, compile_lexicon(frequent_words(docs, vocabulary), vocabulary)))

    kind = (struct(n_tokens=LONG, ids_sha256=T.StringType(), decoded_sha256=T.StringType()) if digests
            else struct(ids=T.ArrayType(T.IntegerType()), decoded=T.StringType()))

    def ids_and_text(ids: str, decoded: str) -> tuple:
        return [int(i) for i in ids.split()], decoded

    def summary(ids: str, decoded: str) -> tuple:
        return (ids.count(" ") + bool(ids), hashlib.sha256(ids.encode()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest())

    @F.arrow_udf(kind)
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        definition, lexicon = shared.value
        encoder = Encoder(Vocabulary(definition), Automaton.mapped(lexicon))
        result = summary if digests else ids_and_text
        for batch in batches:
            texts = [t.as_buffer().to_pybytes() if t.is_valid else None for t in batch.cast(pa.large_binary())]
            yield columns_of([result(*found) for found in encoder.encode(texts)], kind)
    return run(docs["text"])


def encoding_report(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Number of tokens and digests of the ids and of the decoded text of every document."""
    return docs.select("doc_id", encoding(docs, tokenizer, digests=True).alias("e")).select("doc_id", "e.*")
