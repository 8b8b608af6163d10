"""Text quality by supervised subword embeddings.

Each word of a text stands for itself and for its character n-grams, all hashed
to learned vectors; a word that repeats the one before it adds a feature of its
own. A text is the average of these vectors, from which a softmax layer tells
the label. Training is stochastic gradient descent in numpy over a bounded
sample. Scoring needs only each feature's share in the softmax layer, and works
each distinct word of a batch out once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demopanel.llm.sampling import sample_per_label
from demopanel.llm.words import by_size, distinct_words, utf8

BUCKET_BITS = 17
NGRAMS = (3, 4)
REPEATED = 1 << BUCKET_BITS  # the feature of a repeated word has the row after all buckets
WORDS_AT_ONCE = 50_000
TRAINING_BYTES_AT_ONCE = 1_000_000

_OPEN, _CLOSE, _NOTHING = (pa.scalar(x, pa.large_string()) for x in ("<", ">", ""))
_BASE, _SPREAD = 257, 0x9E3779B97F4A7C15  # of a polynomial hash modulo 2**64 and of its spread over the buckets


def _bucket(codes: np.ndarray) -> np.ndarray:
    return ((codes * np.uint64(_SPREAD)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def word_features(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The buckets of each word and of its character n-grams, with its edges marked, and whose they are."""
    for first in range(0, len(words), WORDS_AT_ONCE):
        data, ends = utf8(pc.binary_join_element_wise(_OPEN, words.slice(first, WORDS_AT_ONCE), _CLOSE, _NOTHING))
        lengths = np.diff(ends, prepend=0)
        owner, place = np.repeat(np.arange(len(ends)), lengths), np.arange(len(data)) - np.repeat(ends - lengths, lengths)
        codes = data.astype(np.uint64)
        powers = np.cumprod(np.full(lengths.max(), _BASE, np.uint64), dtype=np.uint64)
        sums = np.append(np.uint64(0), np.cumsum(codes * powers[place], dtype=np.uint64))
        yield _bucket(sums[ends] - sums[ends - lengths]), first + np.arange(len(ends))
        for n in NGRAMS:
            grams = np.zeros(max(0, len(data) - n + 1), np.uint64)
            for k in range(n):
                grams = grams * np.uint64(_BASE) + codes[k : k + len(grams)]
            inside = np.flatnonzero((place + n <= lengths[owner])[: len(grams)])
            yield _bucket(grams[inside]), first + owner[inside]


def _repeats(at: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Which words repeat the word before them in their text."""
    again = np.zeros(len(at), bool)
    again[1:] = at[1:] == at[:-1]
    again[begins[begins < len(at)]] = False
    return again


def _features_of_texts(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text the distinct features and the share of each."""
    for part in by_size(texts, TRAINING_BYTES_AT_ONCE):
        words, at, begins = distinct_words(part)
        parts = list(word_features(words)) or [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        ids, owner = (np.concatenate(x).astype(np.int32) for x in zip(*parts))
        edges = np.append(0, np.cumsum(np.bincount(owner, minlength=len(words))))
        of_word = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(ids[np.argsort(owner, kind="stable")]))
        again = _repeats(at, begins)
        for start, end in zip(begins[:-1], begins[1:]):
            own = np.asarray(of_word.take(pa.array(at[start:end])).flatten())
            repeated = np.full(again[start:end].sum(), REPEATED, np.int32)
            found, counts = np.unique(np.append(own, repeated), return_counts=True)
            yield found, (counts / max(1, counts.sum())).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    """What each feature adds to the log-odds of label 1, in a text made of it alone."""

    weights: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """The probability of label 1 for each text; texts without words, null ones too, get 0.5."""
        words, at, begins = distinct_words(texts)
        sums, counts = np.zeros(len(words)), np.zeros(len(words))
        for ids, owner in word_features(words):
            sums += np.bincount(owner, self.weights[ids], len(words))
            counts += np.bincount(owner, minlength=len(words))
        again = _repeats(at, begins)
        total = np.append(0, np.cumsum(sums[at] + again * self.weights[REPEATED]))
        size = np.append(0, np.cumsum(counts[at] + again))
        margin = np.diff(total[begins]) / np.maximum(1, np.diff(size[begins]))
        return 1 / (1 + np.exp(-np.clip(margin, -500, 500)))


def train(texts: list[str], labels: list[int], dimensions: int = 8, epochs: int = 5, rate: float = 0.5) -> QualityModel:
    """Learns vectors and softmax layer for labels 0 and 1; the same rows in the same order give the same model."""
    random = np.random.default_rng(0)
    vectors = random.uniform(-1 / dimensions, 1 / dimensions, (REPEATED + 1, dimensions)).astype(np.float32)
    layer = np.zeros((2, dimensions), np.float32)
    features = list(_features_of_texts(pa.array(texts, pa.string())))
    steps = [i for _ in range(epochs) for i in random.permutation(len(texts))]
    for step, i in enumerate(steps):
        ids, shares = features[i]
        average = shares @ vectors[ids]
        logits = layer @ average
        error = np.exp(logits - logits.max())
        error /= error.sum()
        error[labels[i]] -= 1
        error *= rate * (1 - step / len(steps))
        # Shares are small; scaled by the number of features, each vector moves as if it had been met alone.
        vectors[ids] -= np.minimum(1, shares * len(ids))[:, None] * (error @ layer)
        layer -= error[:, None] * average
    return QualityModel(vectors @ (layer[1] - layer[0]))


def fit(docs: DataFrame, labels: DataFrame, per_label: int = 1500) -> QualityModel:
    """Trains on about `per_label` documents of each label, drawn by a hash of doc_id.

    `docs` has doc_id and text, `labels` has doc_id and label (0 or 1). Null
    labels and labels without a document are ignored. Without labelled rows every
    text scores 0.5.
    """
    drawn = sample_per_label(labels.where("label in (0, 1)").select("doc_id", "label"), per_label)
    # Bounded by per_label, so every executor can hold it.
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("doc_id", "text", "label").collect()
    rows.sort(key=lambda r: (r.doc_id, r.label, r.text or ""))
    return train([r.text or "" for r in rows], [r.label for r in rows])


def score(text: Column, model: QualityModel) -> Column:
    """The probability of label 1 for each text; null counts as empty."""

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts))

    # Spark would otherwise score again for each use of the column.
    return scores.asNondeterministic()(text)
