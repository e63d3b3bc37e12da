"""Text quality on an ordered scale of grades, learnt from rated documents.

A cumulative-link model: one weighted sum of a text's hashed features, shared by
all grades, is set against ordered thresholds. The share of the scale beyond each
threshold gives the probability of that grade or a better one, and their sum the
expected grade.

Features are shares of the whole text: how often each hashed word occurs, each run
of three kinds of characters, and words that repeat one of the three before them.

Defined results: a NULL or empty text has no features and gets the grade of the
thresholds alone. Ratings that are NULL are not learnt from. Grades are the
distinct ratings in ascending order; with a single one every text gets it, and
with none the expected grade is NULL and every text is kept. Other columns pass
through ``keep_good`` and are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.words import hash_words, text_slices

WORD_BITS = 14
SHAPES = 16**3
WIDTH = SHAPES + (1 << WORD_BITS) + 1
SLICE_BYTES = 1 << 19  # rated at once; each worker of an executor holds arrays of some thirty times that

# Kinds of bytes: lower case and non-ASCII, upper case, digits, space, line break, other controls, then punctuation.
_KIND = np.zeros(256, dtype=np.int32)
_KIND[0x41:0x5B], _KIND[0x30:0x3A], _KIND[:0x20], _KIND[0x20], _KIND[[0x0A, 0x0D]] = 1, 2, 5, 3, 4
for _i, _c in enumerate(b for b in range(0x21, 0x7F) if not chr(b).isalnum()):
    _KIND[_c] = 6 + {".": 0, ",": 0, "'": 1, '"': 1, "-": 1, "!": 2, "?": 2, "|": 3, "#": 4, "$": 5, "%": 6, "&": 7,
                     "*": 8}.get(chr(_c), 9)


def _features(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Feature numbers in text order and each text's bounds in them, per family."""
    kinds = _KIND[data]
    shapes = np.zeros(len(data), dtype=np.int32)
    shapes[2:] = kinds[:-2] * 256 + kinds[1:-1] * 16 + kinds[2:]
    del kinds
    yield shapes, bounds
    del shapes
    words, _, _, first = hash_words(data, bounds)
    yield (words >> np.uint64(64 - WORD_BITS)).astype(np.int32) + SHAPES, first
    again = np.zeros(len(words), dtype=bool)
    for back in range(1, 4):
        again[back:] |= words[back:] == words[:-back]
    yield np.where(again, WIDTH - 1, -1), first


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0.0], np.cumsum(values)])[bounds])


class GradeModel:
    """Weights shared by all grades, and the thresholds between grades."""

    def __init__(self, texts: pa.Array, ratings: np.ndarray, rounds: int = 200, rate: float = 1.0):
        self.grades, grade = np.unique(ratings, return_inverse=True)
        self.weights = np.zeros(WIDTH)
        share = np.cumsum(np.bincount(grade, minlength=1))[:-1] / max(1, len(grade))
        self.thresholds = np.log(share / (1 - share))
        if len(self.grades) < 2:
            return
        text, feature, value = self._table(texts)
        y = np.zeros((len(grade), 2))
        state = [np.zeros(WIDTH), np.zeros(WIDTH)]
        for step in range(1, rounds + 1):
            total = np.bincount(text, value * self.weights[feature], len(grade))
            limits = np.concatenate([[-np.inf], self.thresholds, [np.inf]])
            above, below = _share(limits[grade + 1] - total), _share(limits[grade] - total)
            y[:, 0], y[:, 1] = above * (1 - above), below * (1 - below)
            slope = (y[:, 0] - y[:, 1]) / np.maximum(above - below, 1e-9)  # of the loss, by the weighted sum
            push = np.bincount(feature, value * slope[text], WIDTH) / len(grade) + 1e-6 * self.weights
            state[0] = 0.9 * state[0] + 0.1 * push
            state[1] = 0.99 * state[1] + 0.01 * push**2
            self.weights -= rate * (state[0] / (1 - 0.9**step)) / (np.sqrt(state[1].max() / (1 - 0.99**step)) + 1e-9)
            for k in range(len(self.thresholds)):
                low, high = grade == k, grade == k + 1
                pull = (y[low, 0] / np.maximum(above - below, 1e-9)[low]).sum() - (
                    y[high, 1] / np.maximum(above - below, 1e-9)[high]).sum()
                self.thresholds[k] += 10 * rate * pull / len(grade)
            self.thresholds = np.maximum.accumulate(self.thresholds)

    @staticmethod
    def _table(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, feature, share of the text) for every feature that occurs."""
        parts = []
        for a, b, data, bounds in text_slices(texts):
            for feature, first in _features(data, bounds):
                row = np.repeat(np.arange(b - a), np.diff(first))
                pair, count = np.unique(row[feature >= 0] * WIDTH + feature[feature >= 0], return_counts=True)
                row = pair // WIDTH
                parts.append((row + a, pair % WIDTH, count / np.diff(first)[row]))
        return tuple(np.concatenate(c) for c in zip(*parts))

    def sums(self, texts: pa.Array) -> np.ndarray:
        """Each text's weighted sum."""
        weights = np.append(self.weights, 0.0)  # feature -1 weighs nothing
        out = np.zeros(len(texts))
        for a, b, data, bounds in text_slices(texts, SLICE_BYTES):
            for feature, first in _features(data, bounds):
                out[a:b] += _sums(weights[feature], first) / np.maximum(np.diff(first), 1)
        return out

    def tails(self, texts: pa.Array) -> np.ndarray:
        """Per text the probability of each grade but the lowest, or a better one."""
        return 1 - _share(self.thresholds[None, :] - self.sums(texts)[:, None])


def _share(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit(docs: DataFrame, ratings: DataFrame, rating_column: str = "quality", sample_rows: int = 6_000) -> GradeModel:
    """Learn from at most ``sample_rows`` rated documents, picked by a hash of
    their ids among all ratings."""
    known = ratings.select("doc_id", F.col(rating_column).cast("double").alias("rating")).dropna()
    picked = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    sample = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").toArrow().sort_by("doc_id")
    return GradeModel(sample.column("text").combine_chunks().cast(pa.string()), sample.column("rating").to_numpy())


def grade(docs: DataFrame, model: GradeModel, least_tail: float = 0.5) -> DataFrame:
    """Per document: doc_id, the expected grade, the probability of more than the
    lowest grade, and whether that reaches ``least_tail``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            n = batch.num_rows
            if len(known.grades):
                tails = known.tails(batch.column(1))
                expected = pa.array(known.grades[0] + tails @ np.diff(known.grades))
                good = tails[:, 0] if tails.shape[1] else np.ones(n)
            else:
                expected, good = pa.nulls(n, pa.float64()), np.ones(n)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0), "expected_grade": expected,
                                              "above_lowest": good, "kept": good >= least_tail})

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        rate, "doc_id bigint, expected_grade double, above_lowest double, kept boolean")


def keep_good(docs: DataFrame, model: GradeModel, least_tail: float = 0.5) -> DataFrame:
    """The rows whose text is likely better than the lowest grade, unchanged."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tails = shared.value.tails(batch.column("text"))
            yield batch.filter(pa.array(tails[:, 0] >= least_tail)) if tails.shape[1] else batch

    return docs.mapInArrow(keep, docs.schema)
