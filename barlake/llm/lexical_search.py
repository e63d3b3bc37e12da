"""The documents that match each of a set of texts best, by their words.

All terms of the items become one automaton that reads a document's text once and
finds every term in it. Terms stand between separators in the automaton, so a term
never matches inside a longer one. There is no index of the documents: one pass
counts the documents of each term, a second one scores and keeps the best of each
task, which are then ranked together.

A term is a run of letters, digits and characters beyond ASCII; only A-Z is folded.
A term that ``n`` of ``N`` documents hold weighs floor(1000 ln((2N + 2) / (2n + 1))).
A document's score for an item sums, over the item's terms with repeats, the weight
times a count that levels off and is damped in long documents (see ``Index.scores``),
in whole numbers, so that equal scores are really equal.

The automaton travels to the tasks. It is made of at most ``part_chars`` characters
of items, with two passes for each part, so its size is bounded for any item table.

Defined results: documents without a term match nothing and count nowhere. Those
without an id count in the statistics but are not listed. Rows that repeat a document
are documents of their own. Items without an id or a term have no results; rows with
the same item id are one item with the terms of all its different texts.
"""

from __future__ import annotations

import codecs
import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.llm.words import text_slices

DOCUMENTS, TERMS = -1, -2  # rows of the statistics that belong to no term
FOUND = "item_id bigint, doc_id bigint, score bigint"
CELLS = 1 << 21  # scores of so many pairs of document and item are held at once
PIECE_BYTES = 1 << 22

# Each byte as the automaton reads it: separators as spaces, A-Z as a-z.
_READ = np.array([b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)], dtype=np.uint8)


def _spaced(data: np.ndarray) -> Iterator[str]:
    """A text as the automaton reads it, with a separator at either end."""
    yield " "
    decoder = codecs.getincrementaldecoder("utf-8")()
    for at in range(0, len(data), PIECE_BYTES):
        yield decoder.decode(data[at:at + PIECE_BYTES].tobytes())
    yield " "


class Index:
    """The terms of some items, and which items have them how often."""

    def __init__(self, ids: list[int], texts: list[str]):
        terms: dict[int, Counter] = {}
        for item, text in zip(ids, texts):
            read = _READ[np.frombuffer(text.encode(), dtype=np.uint8)].tobytes().decode()
            terms.setdefault(item, Counter()).update(t for t in read.split(" ") if t)
        self.items = np.array(sorted(terms), dtype=np.int64)
        self.terms = sorted(set().union(*terms.values()))
        self.automaton = ahocorasick.Automaton()
        place = {term: i for i, term in enumerate(self.terms)}
        for term, i in place.items():
            self.automaton.add_word(f" {term} ", i)
        self.automaton.make_automaton()
        held = sorted((place[t], k, n) for k, item in enumerate(self.items.tolist()) for t, n in terms[item].items())
        term, self.holder, self.repeats = (np.array(c, dtype=np.int64) for c in zip(*held)) if held else [np.zeros(0, np.int64)] * 3
        self.first = np.searchsorted(term, np.arange(len(self.terms) + 1))

    def counts(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The terms that a text holds, and how often."""
        found: Counter = Counter()
        reader = self.automaton.iter("")
        for piece in _spaced(data):
            reader.set(piece)  # goes on in the state that the last piece led to
            found.update(map(itemgetter(1), reader))
        return np.fromiter(found, np.int64, len(found)), np.fromiter(found.values(), np.int64, len(found))

    def read(self, texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Each text with terms: its row, their number, those in the index, and how often."""
        for a, _, data, bounds in text_slices(texts):
            data = _READ[data]
            starts = data != 32
            starts[1:] &= (data[:-1] == 32)
            inner = bounds[:-1][bounds[:-1] < len(data)]
            starts[inner] = data[inner] != 32
            total = np.concatenate([[0], np.cumsum(starts)])[bounds]
            for i in np.flatnonzero(np.diff(total)).tolist():
                yield a + i, int(total[i + 1] - total[i]), *self.counts(data[bounds[i]:bounds[i + 1]])

    def scores(self, terms: np.ndarray, counts: np.ndarray, weights: np.ndarray, length: int) -> np.ndarray:
        """One text's score for each item. ``length`` is 100 for a text of average length."""
        values = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * length))
        first, held = self.first[terms], self.first[terms + 1] - self.first[terms]
        entry = np.repeat(first - np.cumsum(held) + held, held) + np.arange(held.sum())
        out = np.zeros(len(self.items), dtype=np.int64)
        np.add.at(out, self.holder[entry], np.repeat(values, held) * self.repeats[entry])
        return out


class Best:
    """The ``most`` best documents of each item so far."""

    def __init__(self, items: int, most: int):
        self.most, self.least = most, np.ones(items, dtype=np.int64)
        self.item = self.doc = self.score = np.zeros(0, dtype=np.int64)

    def add(self, docs: list[int], scores: list[np.ndarray]) -> None:
        table = np.stack(scores)
        row, item = np.nonzero(table >= self.least)
        item, doc, score = (np.concatenate(c) for c in (
            (self.item, item), (self.doc, np.array(docs, dtype=np.int64)[row]), (self.score, table[row, item])))
        order = np.lexsort((doc, -score, item))
        item, doc, score = item[order], doc[order], score[order]
        place = np.arange(len(item)) - np.searchsorted(item, item)
        keep = place < self.most
        self.item, self.doc, self.score = item[keep], doc[keep], score[keep]
        last = place == self.most - 1
        self.least[item[last]] = score[last]


def _statistics(docs: DataFrame, index: Broadcast) -> tuple[int, int, np.ndarray]:
    """Documents with terms, all their terms, and the documents of each indexed term."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = index.value
        held, documents, terms = np.zeros(len(own.terms), dtype=np.int64), 0, 0
        for batch in batches:
            for _, length, found, _ in own.read(batch.column(1)):
                documents, terms = documents + 1, terms + length
                held[found] += 1
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_pydict({"term": pa.array(np.append(some, [DOCUMENTS, TERMS]), pa.int64()),
                                          "n": pa.array(np.append(held[some], [documents, terms]), pa.int64())})

    sums = docs.mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    n = dict(zip(sums.column("term").to_pylist(), sums.column("n").to_pylist()))
    return n.get(DOCUMENTS, 0), n.get(TERMS, 0), np.array([n.get(i, 0) for i in range(len(index.value.terms))], dtype=np.int64)


def _best_of_tasks(docs: DataFrame, index: Broadcast, most: int) -> DataFrame:
    documents, terms, held = _statistics(docs, index)
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in held.tolist()], dtype=np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = index.value
        best, at_once = Best(len(own.items), most), max(1, CELLS // max(1, len(own.items)))
        ids: list[int] = []
        scores: list[np.ndarray] = []
        for batch in batches:
            doc_ids = batch.column(0).to_pylist()
            for row, length, found, counts in own.read(batch.column(1)):
                if len(found) and doc_ids[row] is not None:
                    ids.append(doc_ids[row])
                    scores.append(own.scores(found, counts, weights, 25 + 75 * length * documents // terms))
                    if len(ids) == at_once:
                        best.add(ids, scores)
                        ids, scores = [], []
        if ids:
            best.add(ids, scores)
        yield pa.RecordBatch.from_pydict({"item_id": own.items[best.item], "doc_id": best.doc, "score": best.score})

    return docs.mapInArrow(search, FOUND)


def best_documents(docs: DataFrame, items: DataFrame, most: int = 10, part_chars: int = 20_000_000, id_column: str = "doc_id",
                   text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """Each item's ``most`` best documents with a score above 0: item_id, rank from
    1, doc_id, score. Of equal scores the smaller doc_id comes first."""
    docs = docs.select(docs[id_column].cast("bigint").alias("doc_id"), docs[text_column].alias("text"))
    items = items.select(items[item_column].cast("bigint").alias("id"), items[item_text_column].alias("text"))
    items = items.where("id IS NOT NULL AND text IS NOT NULL").distinct()
    parts = max(1, -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // part_chars))

    def of(part: int) -> DataFrame:
        own = items.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == part).toArrow()
        index = Index(own.column("id").to_pylist(), own.column("text").to_pylist())
        if not index.terms:
            return docs.sparkSession.createDataFrame([], FOUND)
        return _best_of_tasks(docs, docs.sparkSession.sparkContext.broadcast(index), most)

    ranked = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    found = reduce(DataFrame.unionByName, map(of, range(parts))).withColumn("rank", F.row_number().over(ranked))
    return found.where(F.col("rank") <= most).select("item_id", "rank", "doc_id", "score")
