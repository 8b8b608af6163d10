"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts up to a fixed length with counts of
the bytes that followed. A byte unseen after a context costs an escape and is
predicted from the next shorter one. The counts are frozen after training, so
the cost of a byte depends on its context alone, and the code length of a text
is a sum over one table. The language that codes a text shortest is predicted.
"""

from __future__ import annotations

import functools
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demopanel.llm.sampling import sample_per_label
from demopanel.llm.words import by_size, utf8

ORDER = 3
BYTES_AT_ONCE = 1_000_000
UNDETERMINED = "und"
START = 0x0A  # every text is preceded by line ends

_LETTER = regex.compile(r"\p{L}")


def _grams(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Each byte with the ORDER bytes before it in its text, as one number with the latest byte lowest."""
    codes = data.astype(np.uint32)
    for back in range(1, min(ORDER, len(data)) + 1):
        codes[back:] |= data[: len(data) - back].astype(np.uint32) << np.uint32(8 * back)
    starts = np.append(0, ends[:-1])[: len(ends)]
    for place in range(ORDER):
        own = np.uint32((1 << 8 * (place + 1)) - 1)
        earlier = np.uint32(sum(START << 8 * back for back in range(place + 1, ORDER + 1)))
        at = starts[starts + place < ends] + place
        codes[at] = codes[at] & own | earlier
    return codes


class Model:
    """Code lengths under frozen counts.

    `grams` are numbers as from _grams, `counts` has a row for each of them and a
    column per language. Contexts met fewer than `least` times are left out, and
    the next shorter one stands in for them.
    """

    def __init__(self, languages: list[str], grams: np.ndarray, counts: np.ndarray, least: int = 3):
        self.languages = languages
        used = np.unique(np.append(grams.view(np.uint8), np.uint8(START)))
        self.symbols = len(used) + 1  # the last one stands for all bytes never seen
        self.symbol = np.full(256, len(used), np.int32)
        self.symbol[used] = np.arange(len(used))
        bytes_per_symbol = np.append(np.ones(len(used), np.float32), np.float32(256 - len(used)))[None, :, None]
        digits = [self._digit(grams, back) for back in range(ORDER + 1)]
        chances = np.full((1, self.symbols, len(languages)), 1 / 256, np.float32)
        self.node = np.zeros(1, np.int32)  # the row of `chances` for each context
        context = np.zeros(len(grams), np.int64)
        for order in range(ORDER + 1):
            if order:
                context = context + digits[order] * np.int64(self.symbols) ** (order - 1)
                # The next shorter context has the same latest bytes, which are the lowest digits.
                self.node = np.tile(self.node, self.symbols)
            seen, at = np.unique(context, return_inverse=True)
            often = np.bincount(at, counts.sum(1), len(seen)) >= least
            number = np.cumsum(often) - 1
            count = np.zeros((often.sum(), self.symbols, len(languages)), np.float32)
            np.add.at(count, (number[at[often[at]]], digits[0][often[at]]), counts[often[at]])
            shorter = chances[self.node[seen[often]]]
            self.node[seen[often]] = len(chances) + np.arange(often.sum())
            chances = np.concatenate([chances, _with_escapes(count, shorter, bytes_per_symbol)])
        self.bits = -np.log2(np.maximum(chances, 1e-30)).reshape(len(chances) * self.symbols, len(languages))

    def _digit(self, codes: np.ndarray, back: int) -> np.ndarray:
        return self.symbol[(codes >> np.uint32(8 * back)) & np.uint32(255)]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """The bits that each text takes in each language; null counts as empty."""
        data, ends = utf8(texts)
        lengths, codes = np.zeros((len(texts), len(self.languages))), _grams(data, ends)
        for first in range(0, len(codes), BYTES_AT_ONCE):
            part = codes[first : first + BYTES_AT_ONCE]
            context = np.zeros(len(part), np.int64)
            for back in range(ORDER, 0, -1):
                context = context * self.symbols + self._digit(part, back)
            bits = self.bits[self.node[context] * np.int64(self.symbols) + self._digit(part, 0)]
            borders = np.unique(np.append(first, ends[(ends > first) & (ends < first + len(part))]))
            lengths[np.searchsorted(ends, borders, "right")] += np.add.reduceat(bits, borders - first, dtype=np.float64)
        return lengths

    def predict(self, texts: pa.Array) -> Iterator[tuple[str, float]]:
        """The language of each text and its share of the likelihood under all languages."""
        for part in by_size(texts):
            for text, bits in zip(part, self.code_lengths(part)):
                if not self.languages or not _LETTER.search(text.as_py() or ""):
                    yield UNDETERMINED, 0.0
                else:
                    best = int(bits.argmin())
                    yield self.languages[best], float(1 / np.exp2(np.maximum(-1000, bits[best] - bits)).sum())


def _with_escapes(count: np.ndarray, shorter: np.ndarray, bytes_per_symbol: np.ndarray) -> np.ndarray:
    """The chance of each symbol after each context, unseen ones sharing the escape as the shorter context has them."""
    kinds = (count > 0).sum(1, keepdims=True).astype(np.float32)
    size = np.maximum(1, count.sum(1, keepdims=True) + kinds)
    unseen = np.where(count > 0, 0, shorter * bytes_per_symbol).sum(1, keepdims=True)
    escaped = shorter * (kinds / size / np.maximum(unseen, 1e-30))
    return np.where(kinds == 0, shorter, np.where(count > 0, count / size, escaped)).astype(np.float32)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for label in batch["label"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["label"], label))
            for part in by_size(texts):
                grams, counts = np.unique(_grams(*utf8(part)), return_counts=True)
                yield pa.RecordBatch.from_pydict(
                    {"label": pa.array([label] * len(grams), pa.string()), "gram": grams.astype(np.int64), "count": counts}
                )


def fit(docs: DataFrame, per_language: int = 500) -> bytes:
    """Counts contexts in about `per_language` documents of each language, drawn by a hash of doc_id.

    `docs` has doc_id, text and label (a string); rows with a null label teach
    nothing. Returns the packed counts, whose size the sample bounds.
    """
    labelled = docs.where("label is not null").select("doc_id", "text", "label")
    sample = sample_per_label(labelled, per_language).select("label", "text")
    counted = sample.mapInArrow(_count_grams, "label string, gram bigint, count bigint")
    rows = counted.groupBy("label", "gram").agg(F.sum("count").alias("count")).toArrow()
    languages = sorted(rows["label"].unique().to_pylist())
    grams, at = np.unique(rows["gram"].to_numpy().astype(np.uint32), return_inverse=True)
    counts = np.zeros((len(grams), len(languages)), np.float32)
    counts[at, np.searchsorted(languages, rows["label"].to_numpy().astype(str)) if languages else at] = rows["count"].to_numpy()
    return pickle.dumps((languages, grams, counts))


@functools.lru_cache(maxsize=1)
def load(packed: bytes) -> Model:
    return Model(*pickle.loads(packed))


def language(text: Column, spark: SparkSession, packed: bytes) -> Column:
    """The language of each text and a score from 0 to 1, as struct<lang, score>.

    Texts that are null or have no letter are undetermined, with score 0; so is
    every text if no language was learned.
    """
    counts = spark.sparkContext.broadcast(packed)

    @F.arrow_udf("struct<lang:string,score:double>")
    def predictions(texts: pa.Array) -> pa.Array:
        found = list(load(counts.value).predict(texts))
        langs, scores = zip(*found) if found else ((), ())
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    # Spark would otherwise predict again for each use of the column.
    return predictions.asNondeterministic()(text)
