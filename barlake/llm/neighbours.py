"""Approximate nearest neighbours by a forest of hash prefixes.

All vectors are indexed, in blocks of bounded size. Within a block each tree is
a sorted array of long bit strings, the signs of random projections of the
vectors about the block's mean. A query descends every tree to its longest
matching prefix, then ascends all trees together, one bit at a time, until the
prefixes hold enough candidates. Exact distances pick the nearest of them, and
the blocks' answers are merged per query.

Random projections tell vectors apart only slowly when even the nearest are far
away, as unrelated vectors in many dimensions are. ``share`` sets how much of a
block the prefixes must hold, counted over all trees with repeats, before the
ascent ends; it trades recall against work at any data size.

Defined results: vectors that are NULL, all zero, or hold a NULL, NaN or
infinite component take no part, neither do rows with a NULL id. Vectors are
compared only with vectors of the same length. Equal distances rank by smaller
id, and rows that repeat an id are one candidate each. With fewer candidates
than asked for, a query returns them all. Other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BITS = 32
RESULT_DDL = "query_id bigint, vec_id bigint, score double"


class PrefixForest:
    """Sorted bit strings of one block's vectors, one array per tree."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, trees: int, seed: int = 7):
        self.ids, self.vectors = ids, vectors
        self.centre = vectors.mean(axis=0)
        self.planes = np.random.default_rng(seed).standard_normal((vectors.shape[1], trees * BITS)).astype("f4")
        codes = self.codes(vectors)
        self.order = np.argsort(codes, axis=0, kind="stable").T.copy()
        self.strings = np.take_along_axis(codes.T, self.order, axis=1)

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """One bit string per vector and tree."""
        out = np.empty((len(vectors), self.planes.shape[1] // BITS), dtype=np.uint32)
        for i in range(0, len(vectors), 4096):
            signs = ((vectors[i:i + 4096] - self.centre).astype("f4") @ self.planes) > 0
            out[i:i + 4096] = np.packbits(signs, axis=1).view(">u4")
        return out

    def candidates(self, queries: np.ndarray, enough: int) -> Iterator[np.ndarray]:
        """Row numbers of each query's candidates."""
        codes = self.codes(queries)
        low = np.zeros((len(queries), len(self.order)), dtype=np.int64)
        high = np.full_like(low, len(self.ids))
        rising = np.ones(len(queries), dtype=bool)
        for bits in range(BITS, 0, -1):
            free = np.uint32((1 << (BITS - bits)) - 1)
            for tree, strings in enumerate(self.strings):
                own = codes[rising, tree]
                low[rising, tree] = np.searchsorted(strings, own & ~free)
                high[rising, tree] = np.searchsorted(strings, own | free, side="right")
            rising &= (high - low).sum(axis=1) < enough
            if not rising.any():
                break
        low[rising], high[rising] = 0, len(self.ids)
        for lows, highs in zip(low, high):
            seen = np.zeros(len(self.ids), dtype=bool)
            for order, a, b in zip(self.order, lows, highs):
                seen[order[a:b]] = True
            yield np.flatnonzero(seen)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, count: int, share: float) -> dict[str, np.ndarray]:
        """The nearest found of each query, in no order."""
        found = []
        for i, near in enumerate(self.candidates(queries, math.ceil(share * len(self.ids)))):
            near = near[self.ids[near] != query_ids[i]]
            distance = np.sqrt(((self.vectors[near] - queries[i]) ** 2).sum(axis=1))
            best = np.lexsort((self.ids[near], distance))[:count]
            found.append((np.full(len(best), query_ids[i]), self.ids[near][best], distance[best]))
        columns = [np.concatenate(c) for c in zip(*found)]
        return dict(zip(("query_id", "vec_id", "score"), columns))


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype("f8")
    return flat.reshape(len(column), -1)


def usable(vector: Column) -> Column:
    """True for vectors that have a direction and only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, count: int = 10, trees: int = 24, share: float = 0.9,
            block_rows: int = 16_384, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``count`` nearest found of each query row among all other rows:
    query_id, rank from 1, vec_id and the exact Euclidean distance as score."""
    rows = (vectors.where(vectors[id_column].isNotNull() & usable(vectors[vector_column]))
            .select(vectors[id_column].cast("bigint").alias("id"),
                    vectors[vector_column].cast("array<double>").alias("vector"), is_query.alias("asks")))
    blocks = max(1, math.ceil(rows.count() / block_rows))
    length = F.size("vector").alias("length")
    indexed = rows.select(F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), length,
                          F.lit(0).alias("role"), "id", "vector")
    asking = rows.where("asks").select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), length,
                                       F.lit(1).alias("role"), "id", "vector")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        cell, forest = None, None
        for batch in batches:
            keys = np.stack([batch.column(i).to_numpy() for i in range(3)], axis=1)
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1), len(keys)]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                block, size, role = keys[a]
                part = batch.slice(a, b - a)
                ids, matrix = part.column(3).to_numpy(), _matrix(part.column(4))
                if (block, size) != cell:
                    cell, forest, held = (block, size), None, []
                if role == 0:
                    held.append((ids, matrix))
                    continue
                if forest is None and held:
                    own, vectors = (np.concatenate(x) for x in zip(*held))
                    own, first = np.unique(own, return_index=True)  # rows with one id are in one block
                    forest = PrefixForest(own, vectors[first], trees)
                    held = []
                if forest is not None:
                    yield pa.RecordBatch.from_pydict(forest.search(ids, matrix, count, share))

    found = (indexed.unionByName(asking).repartition(blocks, "block").sortWithinPartitions("block", "length", "role")
             .mapInArrow(search, RESULT_DDL))
    found = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))  # a repeated query is one query
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))
