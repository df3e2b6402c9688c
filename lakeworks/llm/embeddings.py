"""Subword embedding classifier: hashed n-gram vectors, averaged, into a softmax.

Every word is a bag of hashed pieces: the word itself and its character
n-grams. A document is the average of its words' vectors, and a linear softmax
over that average gives the class probabilities. Vectors and softmax are
trained together by stochastic gradient descent in numpy, so words that were
never seen, misspellings included, share the vectors of their n-grams.

Training takes a bounded sample of labelled texts on the driver. Scoring runs
in Spark tasks: because the output layer is linear, a word adds one number to
the score wherever it stands, which each Python worker remembers.
"""

from __future__ import annotations

import ctypes
import math
import sys
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from string import punctuation
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Words a worker remembers before it starts afresh; bounds its memory.
REMEMBERED_WORDS = 400_000


@dataclass(frozen=True)
class Features:
    """How a text becomes words and pieces; the same for training and scoring.

    ``prose`` looks at what is said: letter case, punctuation at a word's ends
    and repetition don't count. Otherwise they do, and bigrams of a word with
    itself have a vector of their own. ``padding`` neutral words join every
    average, so that one odd word doesn't decide over a short text.
    """

    prose: bool = True
    padding: int = 20
    shortest: int = 4
    longest: int = 5
    buckets: int = 1 << 17

    def words(self, text: str | None) -> list[str]:
        if not text:
            return []
        return list(dict.fromkeys(text.lower().split())) if self.prose else text.split()

    def pieces(self, word: str) -> list[int]:
        """Buckets of the word and of its character n-grams, with the word's ends marked."""
        marked = f"<{word.strip(punctuation) if self.prose else word}>"
        grams = {marked}
        for n in range(self.shortest, self.longest + 1):
            grams.update(marked[i : i + n] for i in range(len(marked) - n + 1))
        return [crc32(gram.encode("utf-8", "surrogatepass")) % self.buckets for gram in grams]

    def repeated(self, words: list[str]) -> int:
        """Bigrams of a word with itself; they share one vector, the last one."""
        return 0 if self.prose else sum(map(str.__eq__, words, words[1:]))


@dataclass(frozen=True)
class Classifier:
    """Trained weights: one number per bucket for class 1 against class 0, and a bias."""

    features: Features
    weights: np.ndarray
    bias: float

    def score(self, text: str | None, known: dict[str, float]) -> float:
        """Probability of class 1; a text without words gets that of the bias."""
        words = self.features.words(text)
        total = sum(map(known.__getitem__, words)) + self.features.repeated(words) * float(self.weights[-1])
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, total / max(1, len(words) + self.features.padding) + self.bias))))


class _WordScores(dict):
    """Score of each word met so far, worked out at first sight."""

    def __init__(self, model: Classifier):
        super().__init__()
        self.model = model

    def __missing__(self, word: str) -> float:
        found = self.model.features.pieces(word)
        value = float(self.model.weights[found].sum()) / len(found)
        self[word] = value
        return value


class _Batch:
    """A few texts as one sparse two-layer sum: pieces into words, words into texts."""

    def __init__(self, texts: Sequence[str | None], labels: np.ndarray, features: Features, known: dict[str, bytes]):
        self.labels = labels
        slots: dict[str, int] = {}
        owner, word, share = [], [], []
        same = np.zeros(len(texts), np.float32)
        for row, text in enumerate(texts):
            words = features.words(text)
            same[row] = features.repeated(words) / max(1, len(words) + features.padding)
            for token, times in Counter(words).items():
                owner.append(row)
                word.append(slots.setdefault(token, len(slots)))
                share.append(times / (len(words) + features.padding))
        self.same = same
        self.owner, self.word, self.share = np.array(owner, np.int32), np.array(word, np.int32), np.array(share, np.float32)
        # Bytes take half the memory of small arrays.
        pieces = [known[w] if w in known else known.setdefault(w, np.array(features.pieces(w), np.int32).tobytes()) for w in slots]
        self.sizes = np.fromiter(map(len, pieces), np.int32, len(pieces)) // 4
        self.words = len(slots)
        self.used, piece = np.unique(np.append(np.frombuffer(b"".join(pieces), np.int32), np.int32(features.buckets)), return_inverse=True)
        self.piece = piece[:-1].astype(np.int32)

    def held(self) -> np.ndarray:
        """The bucket of each piece of each text, once a text; the last one for repeated words."""
        of_word = np.repeat(np.arange(self.words), self.sizes)
        order = np.argsort(self.word, kind="stable")
        first = np.searchsorted(self.word[order], np.arange(self.words + 1))
        times = np.diff(first)[of_word]
        owner = self.owner[order][np.repeat(first[of_word] - np.cumsum(times) + times, times) + np.arange(times.sum())]
        pairs = np.unique(np.repeat(self.piece, times).astype(np.int64) << 32 | owner)
        return np.append(self.used[pairs >> 32], np.full(np.count_nonzero(self.same), self.used[-1]))

    def means(self, vectors: np.ndarray) -> np.ndarray:
        """Average vector of each text, from the vectors of the used buckets (dims x used)."""
        found, of = [], np.repeat(np.arange(self.words), self.sizes)
        for v in vectors:
            of_word = np.bincount(of, v[self.piece], self.words) / self.sizes
            found.append(np.bincount(self.owner, of_word[self.word] * self.share, len(self.labels)) + v[-1] * self.same)
        return np.stack(found, axis=1)

    def pull(self, back: np.ndarray) -> np.ndarray:
        """Gradient of the used buckets from that of each text's average (texts x dims)."""
        found = []
        for g in back.T:
            of_word = np.bincount(self.word, g[self.owner] * self.share, self.words) / self.sizes
            step = np.bincount(self.piece, np.repeat(of_word, self.sizes), len(self.used))
            step[-1] += (g * self.same).sum()
            found.append(step)
        return np.stack(found)


def train(
    texts: Sequence[str | None],
    labels: Sequence[int],
    features: Features,
    share: float | None = None,
    dims: int = 4,
    epochs: int = 15,
    batch: int = 128,
    rate: float = 0.1,
    seed: int = 7,
    rare: float = 0.0,
) -> Classifier:
    """Fit vectors and softmax together; rows must come in a fixed order for a repeatable model.

    Steps are scaled per parameter by its recent gradients, since rare n-grams
    get few of them. Pieces that fewer than ``rare`` of the texts hold learn
    nothing: they would tell the training texts apart by heart. ``share`` is the share of class 1 among all labelled
    rows, where the sample was drawn with another one. Without rows, or with
    one class only, the model gives every text the share seen (one half
    without rows).
    """
    y = np.asarray(labels, dtype=np.int64)
    sampled = (y.sum() + 0.5) / (len(y) + 1.0)
    odds = float(np.log(sampled / (1 - sampled)))
    if len(np.unique(y)) < 2:
        return Classifier(features, np.zeros(features.buckets + 1, np.float32), odds)
    rng = np.random.default_rng(seed)
    order, known = rng.permutation(len(y)), {}
    parts = [order[i : i + batch] for i in range(0, len(y), batch)]
    batches = [_Batch([texts[i] for i in rows], y[rows], features, known) for rows in parts]
    known.clear()
    vectors = rng.normal(0, 0.1, (dims, features.buckets + 1))
    texts_with = np.zeros(features.buckets + 1, np.int64)
    for rows in batches:
        texts_with += np.bincount(rows.held(), minlength=features.buckets + 1)
    learned = texts_with >= rare * len(y)
    vectors[:, ~learned] = 0
    out, bias = rng.normal(0, 0.5, (dims, 2)), np.array([0, odds])
    seen = [np.full(x.shape, 1e-12) for x in (vectors, out, bias)]

    for epoch in range(epochs):
        pace = rate * (1 - epoch / epochs)
        for at in rng.permutation(len(batches)):
            rows = batches[at]
            mean = rows.means(vectors[:, rows.used])
            logits = mean @ out + bias
            error = np.exp(logits - logits.max(axis=1, keepdims=True))
            error /= error.sum(axis=1, keepdims=True)
            error[np.arange(len(error)), rows.labels] -= 1
            steps = (rows.pull(error @ out.T) * learned[rows.used], mean.T @ error, error.sum(axis=0))
            places = ((slice(None), rows.used), slice(None), slice(None))
            for value, size, step, place in zip((vectors, out, bias), seen, steps, places, strict=True):
                size[place] = 0.95 * size[place] + 0.05 * step**2
                value[place] -= pace * step / np.sqrt(size[place] + 1e-16)
    ahead = out[:, 1] - out[:, 0]
    shift = 0.0 if share is None else float(np.log(share / (1 - share))) - odds
    return Classifier(features, (ahead @ vectors).astype(np.float32), float(bias[1] - bias[0]) + shift)


def return_free_memory() -> None:
    """Give memory that training has freed back to the system, where the C library can; the driver lives on for long."""
    if sys.platform == "linux" and (trim := getattr(ctypes.CDLL(None), "malloc_trim", None)):
        trim(0)


def score_column(model: Classifier, text: Column) -> Column:
    """Probability of class 1 for each whole text, as a column."""
    shared = model

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = _WordScores(shared)
        for texts in batches:
            scores = []
            for value in texts:
                if len(known) > REMEMBERED_WORDS:
                    known.clear()
                scores.append(shared.score(value, known))
            yield pd.Series(scores, dtype="float64")

    return score(text)
