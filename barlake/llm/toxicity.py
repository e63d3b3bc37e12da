"""Toxic text, told by how well compression dictionaries of toxic and of ordinary
text fit it. What compresses shorter with the toxic one speaks for toxicity.

Two pairs of zstandard dictionaries look at each text. One pair holds passages,
those with the most word pairs that are typical of their kind first; overlapping
windows of several words over the whole text are compressed with both, so threats
made of everyday words count. The other pair holds single words, so that one
insult in a long text counts; each distinct word is compressed once per worker,
with its letters written twice: a match must save more than it costs to encode.

A document's score is calibrated on labelled texts that the dictionaries have not
seen, from the largest difference and the numbers of large ones, of windows and of
words, and its length.

Defined results: a NULL or empty text has no windows and gets the score of a text
without evidence. Rows without a usable label are not learnt from. With no
labelled rows of either kind every score is 0. Other columns are never read.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.llm.words import NO_TERM, hash_words, text_slices, windows

# An optimal parse with tables just large enough for the dictionaries.
EFFORT = {"strategy": 8, "window_log": 17, "hash_log": 17, "chain_log": 18, "search_log": 9, "min_match": 3,
          "target_length": 64}
TOLD_APART_BYTES = 16_000
COMMON_WORDS = 4_000
LEAD = b" 0123456789 abcdefghijklmnop "  # known to both, so that short windows are compressed at all
STEPS = (4, 6, 8)
WINDOW_WORDS, WINDOW_STEP = 8, 4
PASSAGE_BYTES = 32_000
WINDOW_STEPS = (6, 10, 14)
WINDOW_EFFORT = {"strategy": 3, "window_log": 17, "hash_log": 15, "chain_log": 15, "search_log": 3, "min_match": 4}


def _windows(data: np.ndarray, bounds: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Plain lower-case text; where each window begins and ends in it; the word it
    begins with and its text. The last window of a text ends with the text."""
    _, begin, end, first = hash_words(data, bounds, NO_TERM)
    blank = NO_TERM[data]
    keep = np.ones(len(data), dtype=bool)
    keep[1:] = ~(blank[1:] & blank[:-1])
    plain = np.where(blank, np.uint8(0x20), data)[keep].tobytes().lower()
    at = np.concatenate([[0], np.cumsum(keep)])
    count = np.diff(first)
    number = np.where(count > 0, 1 + np.maximum(0, -(-(count - WINDOW_WORDS) // WINDOW_STEP)), 0)
    text = np.repeat(np.arange(len(count)), number)
    word = first[text] + WINDOW_STEP * (np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number))
    last = np.minimum(word + WINDOW_WORDS, first[text + 1]) - 1
    return plain, at[begin[word]], at[end[last]], word, text


def _passages(texts: pa.Array, toxic: np.ndarray) -> tuple[bytes, bytes]:
    """As many bytes of ordinary and of toxic passages, the most typical ones last."""
    pairs: tuple[list, list] = ([], [])
    for a, b, data, bounds in text_slices(texts):
        hashes, _, _, first = hash_words(data, bounds, NO_TERM)
        for row, i, j in zip(range(a, b), first, first[1:]):
            pairs[int(toxic[row])].append(np.unique(windows(hashes[i:j], 2)))
    counts = [np.unique(np.concatenate([np.zeros(0, dtype=np.uint64), *p]), return_counts=True) for p in pairs]
    typical = []
    for own, other in ((0, 1), (1, 0)):
        known, n = counts[own]
        at = np.minimum(np.searchsorted(counts[other][0], known), max(0, len(counts[other][0]) - 1))
        among = np.where(counts[other][0][at] == known, counts[other][1][at], 0) if len(counts[other][0]) else 0 * n
        typical.append(known[(n >= 3) & (n * (len(pairs[other]) + 1) >= 5 * (among + 1) * len(pairs[own]))])
    found: tuple[dict, dict] = ({}, {})
    for a, _, data, bounds in text_slices(texts):
        hashes, _, _, first = hash_words(data, bounds, NO_TERM)
        both = windows(hashes, 2)
        sums = [np.concatenate([[0], np.cumsum(np.isin(both, t))]) for t in typical]
        plain, begin, end, word, text = _windows(data, bounds)
        last = np.minimum(word + WINDOW_WORDS, first[text + 1]) - 1
        for i, j, k, m, row in zip(begin.tolist(), end.tolist(), word.tolist(), last.tolist(), text.tolist()):
            kind = int(toxic[a + row])
            found[kind][plain[i:j]] = int(sums[kind][m] - sums[kind][k])
    ranked = [b" ".join(sorted(f, key=lambda p: (f[p], zlib.crc32(p)))) for f in found]
    size = min(PASSAGE_BYTES, *map(len, ranked))
    return ranked[0][len(ranked[0]) - size:] + b" ", ranked[1][len(ranked[1]) - size:] + b" "


def _terms(texts: pa.Array) -> Iterator[set[bytes]]:
    for _, _, data, bounds in text_slices(texts):
        _, begin, end, first = hash_words(data, bounds, NO_TERM)
        raw = data.tobytes().lower()
        for a, b in zip(first, first[1:]):
            yield {raw[i:j] for i, j in zip(begin[a:b].tolist(), end[a:b].tolist())}


def _twice(text: bytes) -> bytes:
    return np.repeat(np.frombuffer(text, dtype=np.uint8), 2).tobytes()


class ToxicityModel:
    """Two dictionaries and the weights that turn differences into a score."""

    def __init__(self, texts: pa.Array, toxic: np.ndarray):
        self.weights = None
        for_words = np.arange(len(toxic)) % 4 > 0  # the rest calibrates the score
        if not (toxic.any() and (~toxic).any()):
            self.dictionaries = self.passages = (b" ", b" ")
            return
        self.passages = _passages(texts.filter(pa.array(for_words)), toxic[for_words])
        counts, seen = (Counter(), Counter()), [0, 0]
        for terms, label in zip(_terms(texts.filter(pa.array(for_words))), toxic[for_words].tolist()):
            counts[label].update(terms)
            seen[label] += 1
        ordinary, insults = counts
        telling = {w for w, n in insults.items() if n >= 3 and n * (seen[0] + 1) >= 5 * (ordinary[w] + 1) * seen[1]}
        usual = [w for w, _ in (ordinary + insults).most_common() if w not in telling]
        common = b" ".join(reversed(usual[:COMMON_WORDS]))

        def dictionary(words: list[bytes]) -> bytes:
            chosen = b" ".join(words)[:TOLD_APART_BYTES]
            return b" ".join([common, chosen, LEAD])

        self.dictionaries = (dictionary(usual[COMMON_WORDS:]),
                             dictionary(sorted(telling, key=lambda w: (-insults[w], w))))
        rest = ~for_words
        self.weights = _logistic(self.evidence(texts.filter(pa.array(rest))), toxic[rest])

    def __getstate__(self) -> dict:
        return {"dictionaries": self.dictionaries, "passages": self.passages, "weights": self.weights}

    def _difference(self, word: bytes) -> int:
        if not hasattr(self, "compressors"):
            self.compressors = []
            effort = zstandard.ZstdCompressionParameters(write_content_size=False, write_dict_id=False, **EFFORT)
            for content in self.dictionaries:
                known = zstandard.ZstdCompressionDict(_twice(content), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                known.precompute_compress(compression_params=effort)
                self.compressors.append(zstandard.ZstdCompressor(dict_data=known, compression_params=effort))
        window = _twice(LEAD + word + b" ")
        ordinary, toxic = (len(c.compress(window)) for c in self.compressors)
        return ordinary - toxic

    def window_evidence(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """One row per text: largest difference of its windows, how many reach each step."""
        if not hasattr(self, "window_compressors"):
            effort = zstandard.ZstdCompressionParameters(write_content_size=False, write_dict_id=False, **WINDOW_EFFORT)
            self.window_compressors = []
            for content in self.passages:
                known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                known.precompute_compress(compression_params=effort)
                self.window_compressors.append(zstandard.ZstdCompressor(dict_data=known, compression_params=effort))
        ordinary, toxic = (c.compress for c in self.window_compressors)
        plain, begin, end, _, text = _windows(data, bounds)
        each = np.array([len(ordinary(plain[i:j])) - len(toxic(plain[i:j])) for i, j in zip(begin.tolist(), end.tolist())],
                        dtype=np.int64)
        most = np.zeros(len(bounds) - 1, dtype=np.int64)
        np.maximum.at(most, text, each)
        return np.column_stack([np.minimum(most, 24), *[
            np.log1p(np.bincount(text[each >= step], minlength=len(most))) for step in WINDOW_STEPS]])

    def evidence(self, texts: pa.Array, remember: int = 1_500_000) -> np.ndarray:
        """One row per text: largest difference of its words, how many reach each
        step, length, and the evidence of its windows."""
        known = self.__dict__.setdefault("known", {})
        rows = []
        for _, _, data, bounds in text_slices(texts):
            hashes, begin, end, first = hash_words(data, bounds, NO_TERM)
            distinct, at, word = np.unique(hashes, return_index=True, return_inverse=True)
            found = np.zeros(len(distinct) + 1, dtype=np.int16)
            if len(known) > remember:
                known.clear()
            for i, h in enumerate(distinct.tolist()):
                difference = known.get(h)
                if difference is None:
                    text = data[begin[at[i]]:end[at[i]]].tobytes().lower()
                    difference = known[h] = self._difference(text)
                found[i] = difference
            each = np.append(found[word], 0)
            sums = [np.concatenate([[0], np.cumsum(each[:-1] >= step)]) for step in STEPS]
            length = np.diff(first)
            most = np.where(length > 0, np.maximum.reduceat(each, first[:-1]), 0)
            rows.append(np.column_stack([np.minimum(most, 12), *[np.log1p(np.diff(s[first])) for s in sums],
                                         np.log1p(length), self.window_evidence(data, bounds)]))
        return np.concatenate(rows) if rows else np.zeros((0, len(STEPS) + len(WINDOW_STEPS) + 3))

    def score(self, texts: pa.Array) -> np.ndarray:
        if self.weights is None:
            return np.zeros(len(texts))
        x = self.evidence(texts)
        return 1 / (1 + np.exp(-np.clip(x @ self.weights[1:] + self.weights[0], -30, 30)))


def _logistic(x: np.ndarray, y: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Weights of a lightly regularised logistic regression, the constant first."""
    x = np.column_stack([np.ones(len(x)), x])
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - y) + 0.1 * weights
        bend = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(weights))
        weights -= np.linalg.solve(bend, slope)
    return weights


def fit(docs: DataFrame, labels: DataFrame, usable: Column, sample_rows: int = 3_000) -> ToxicityModel:
    """Learn from at most ``sample_rows`` labelled documents of each kind, picked
    by a hash of their ids among all labels for which ``usable`` holds."""
    known = labels.where(usable & F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", "toxic")
    order = [F.xxhash64("doc_id"), "doc_id"]
    picked = known.where("toxic = 1").orderBy(*order).limit(sample_rows).unionByName(
        known.where("toxic <> 1").orderBy(*order).limit(sample_rows))
    sample = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").toArrow().sort_by("doc_id")
    return ToxicityModel(sample.column("text").combine_chunks().cast(pa.string()),
                         sample.column("toxic").to_numpy() == 1)


def score_toxicity(docs: DataFrame, model: ToxicityModel, least_score: float = 0.7) -> DataFrame:
    """Per document: doc_id, the score from 0 to 1, and whether it counts as toxic."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shared.value.score(batch.column(1))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0), "score": scores,
                                              "predicted": (scores >= least_score).astype(np.int32)})

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        score, "doc_id bigint, score double, predicted int")
