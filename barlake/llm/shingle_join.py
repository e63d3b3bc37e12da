"""Similarity join of documents on the Jaccard index of their word shingles.

Exact: every pair of texts at or above the threshold is found and no other.

1. Each text becomes the set of its hashed shingles. Equal sets collapse into a
   class, which its smallest document stands for.
2. Two similar sets share several of their smallest hashes. Only those are
   exchanged, counted, and the most frequent that a set can do without dropped,
   so a passage that very many documents quote brings none of them together.
   Sets that still share a hash form a family. Texts that merely quote the same
   passages can chain up to very large families. Those are looked at again with
   all hashes of their sets, of which only the rarest have to be shared.
3. Within a family, hashes fall into groups, and a set's counts per group are a
   point. An R-tree over the points bounds the overlap of two sets, or of two
   whole boxes of them, by the sum of the smaller coordinates. Pairs that
   survive the bound are verified on the sets, unless already connected.

A family whose sets exceed ``cell_shingles`` is cut into chunks, and each pair of
chunks is a task of its own, so memory is bounded however large a family gets.
Its work then grows with the square of its number of chunks.

Defined results: words are runs of characters other than ASCII white space, with
A-Z folded. A text with fewer words than a shingle is one shingle; one without
words, or NULL, is an empty set, linked with nothing. Documents with equal sets
are linked. Rows with a NULL id are returned without a component; rows that
repeat an id count as one document for links. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.llm.common import groups, likely_among, staged
from barlake.llm.components import components
from barlake.llm.words import hash_words, mix, shingles, text_slices

SETS_DDL = "doc_id bigint, n_shingles bigint, sum bigint, mixed bigint, spare int, hashes binary"
LEAF = 32


@dataclass(frozen=True)
class Likeness:
    """Shingles of ``words`` words; sets are alike if 100 times their overlap is
    at least ``percent`` times their union.

    ``spare_percent`` sets how many more hashes than necessary are exchanged, as a
    part of those in which alike sets may differ. Short shingles recur by chance,
    and more spare hashes tell that from likeness. Results don't depend on it."""

    words: int = 5
    percent: int = 80
    spare_percent: int = 25

    def least_size(self, n):
        """The fewest shingles that a set alike to one of ``n`` shares with it."""
        return -(-self.percent * n // 100)

    def spare(self, n):
        """How many shared hashes more than one alike sets of this size exchange."""
        return (n - self.least_size(n)) * self.spare_percent // 100

    def exchanged(self, n: int) -> int:
        return n - self.least_size(n) + 1 + self.spare(n)

    def least_overlap(self, total):
        """The smallest overlap of alike sets with ``total`` shingles together."""
        return -(-self.percent * total // (100 + self.percent))

    def alike(self, a: np.ndarray, b: np.ndarray) -> bool:
        if len(a) > len(b):
            a, b = b, a
        at = np.searchsorted(b, a)
        at[at == len(b)] = 0
        shared = int((b[at] == a).sum())
        return 100 * shared >= self.percent * (len(a) + len(b) - shared)


def shingle_sets(docs: DataFrame, like: Likeness, whole: bool = False) -> DataFrame:
    """Per document the size and fingerprint of its set, and its smallest hashes, or
    with ``whole`` all of them. Alike sets share more than ``spare`` of these."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, bounds in text_slices(batch.column(1)):
                words, _, _, first = hash_words(data, bounds)
                sets = [shingles(words[i:j], like.words) for i, j in zip(first, first[1:])]
                size = np.array([len(s) for s in sets], dtype=np.int64)
                least = like.least_size(size)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column(0).slice(a, b - a), "n_shingles": size,
                    "sum": np.array([s.sum(dtype=np.uint64) for s in sets], dtype=np.uint64).view(np.int64),
                    "mixed": np.array([mix(s).sum(dtype=np.uint64) for s in sets], dtype=np.uint64).view(np.int64),
                    "spare": (least - 1 if whole else like.spare(least)).astype(np.int32),
                    "hashes": pa.array([s[:None if whole else like.exchanged(len(s))].tobytes() for s in sets], pa.binary())})

    return docs.mapInArrow(make, SETS_DDL)


def _unpack(classes: DataFrame) -> DataFrame:
    """One row per class and exchanged hash."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [np.frombuffer(h, dtype=np.int64) for h in batch.column("hashes").to_pylist()]
            for a in range(0, len(hashes), 256):
                size = [len(h) for h in hashes[a:a + 256]]
                yield pa.RecordBatch.from_pydict({
                    "hash": np.concatenate(hashes[a:a + 256]),
                    "doc_id": np.repeat(batch.column("doc_id").to_numpy()[a:a + 256], size),
                    "spare": np.repeat(batch.column("spare").to_numpy()[a:a + 256], size)})

    return classes.select("doc_id", "spare", "hashes").mapInArrow(unpack, "hash bigint, doc_id bigint, spare int")


def families(classes: DataFrame) -> DataFrame:
    """(node, root): classes that may be alike have the same root."""
    hashes = _unpack(classes)
    shared = hashes.groupBy("hash").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    common_first = Window.partitionBy("doc_id").orderBy(F.desc("sets"), "hash")  # a document's own hashes only
    kept = (hashes.join(shared, "hash").withColumn("place", F.row_number().over(common_first))
            .where("place > spare").select("hash", "doc_id"))
    kept = staged(kept, "shared-hashes")
    centres = kept.groupBy("hash").agg(F.min("doc_id").alias("centre"))
    return components(kept.join(centres, "hash").select("doc_id", "centre"), "doc_id", "centre")


def split_large(family: DataFrame, rows: DataFrame, like: Likeness, most_sets: int) -> DataFrame:
    """The same with families of more than ``most_sets`` sets split by all their hashes."""
    family = staged(family, "wide-families")
    large = staged(family.groupBy("root").count().where(F.col("count") >= most_sets).select("root"), "large-families")
    if large.isEmpty():
        return family
    nodes = staged(family.join(large, "root").select(F.col("node").alias("doc_id")).union(large), "large-family-nodes")
    texts = likely_among(rows, nodes, "doc_id").hint("merge").join(nodes, "doc_id")
    sets = shingle_sets(texts.select("doc_id", "text"), like, whole=True)
    return family.join(large, "root", "left_anti").select("node", "root").unionByName(families(sets.where("n_shingles > 0")))


class CountTree:
    """Packed R-tree over the group counts of sets.

    A node is a run of points in ``order`` with the largest count of each group
    and the smallest set size in it.
    """

    def __init__(self, sets: list[np.ndarray]):
        sizes = np.array([len(s) for s in sets])
        groups = 1 << int(np.clip(np.ceil(np.log2(sizes.mean() / 4 + 1)), 4, 10))
        member = np.repeat(np.arange(len(sets)), sizes)
        group = (np.concatenate(sets) >> np.uint64(20)) & np.uint64(groups - 1)
        self.sizes = sizes
        self.points = np.bincount(member * groups + group.astype(np.int64), minlength=len(sets) * groups).reshape(
            len(sets), groups).astype(np.int32)
        self.root = self._pack(np.arange(len(sets)))

    def _pack(self, rows: np.ndarray) -> tuple:
        """(rows, largest counts, smallest size, children)"""
        points = self.points[rows]
        children = ()
        if len(rows) > LEAF:
            spread = np.concatenate([points.std(axis=0), [self.sizes[rows].std()]])
            axis = int(spread.argmax())
            along = self.sizes[rows] if axis == points.shape[1] else points[:, axis]
            rows = rows[np.argsort(along, kind="stable")]
            half = len(rows) // 2
            children = (self._pack(rows[:half]), self._pack(rows[half:]))
        return rows, points.max(axis=0), int(self.sizes[rows].min()), children

    def near(self, like: Likeness, one: Callable[[tuple, tuple], bool]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of sets whose bound reaches the smallest overlap of alike sets.
        Pairs of nodes are left out once all sets in them are ``one`` group; nodes
        are compared with themselves first, so near copies soon are."""
        stack = [(self.root, self.root)]
        while stack:
            a, b = stack.pop()
            if a is not b and np.minimum(a[1], b[1]).sum() < like.least_overlap(a[2] + b[2]) or one(a, b):
                continue
            if not a[3] and not b[3]:
                bound = np.minimum(self.points[a[0]][:, None, :], self.points[b[0]][None, :, :]).sum(axis=2)
                need = like.least_overlap(self.sizes[a[0]][:, None] + self.sizes[b[0]][None, :])
                i, j = np.nonzero(np.triu(bound >= need, 1) if a is b else bound >= need)
                yield a[0][i], b[0][j]
            elif a is b:
                left, right = a[3]
                stack += [(left, right), (right, right), (left, left)]
            elif a[3] and (not b[3] or len(a[0]) >= len(b[0])):
                stack += [(child, b) for child in a[3]]
            else:
                stack += [(a, child) for child in b[3]]


class Linked:
    """Which sets are connected so far."""

    def __init__(self, count: int):
        self.parent = list(range(count))
        self.whole: set[int] = set()  # nodes known to be of one group; that never changes

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def _is_whole(self, node: tuple) -> bool:
        if id(node) not in self.whole:
            if node[3]:
                left, right = node[3]
                same = self.root(int(left[0][0])) == self.root(int(right[0][0])) and self._is_whole(left) and self._is_whole(right)
            else:
                same = len({self.root(i) for i in node[0].tolist()}) == 1
            if not same:
                return False
            self.whole.add(id(node))
        return True

    def one(self, a: tuple, b: tuple) -> bool:
        """Whether all sets of both nodes are connected."""
        return self.root(int(a[0][0])) == self.root(int(b[0][0])) and self._is_whole(a) and (a is b or self._is_whole(b))


def alike_pairs(sets: list[np.ndarray], like: Likeness) -> list[tuple[int, int]]:
    """Verified pairs that connect all alike sets: a spanning forest."""
    linked, found = Linked(len(sets)), []
    tree = CountTree(sets) if len(sets) > 2 else None
    for left, right in tree.near(like, linked.one) if tree else [(np.array([0]), np.array([1]))]:
        for i, j in zip(left.tolist(), right.tolist()):
            a, b = linked.root(i), linked.root(j)
            if a != b and like.alike(sets[i], sets[j]):
                linked.parent[b] = a
                found.append((i, j))
    return found


def _links(texts: DataFrame, like: Likeness) -> DataFrame:
    """Links within each cell of documents (cell, doc_id, text)."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for family in groups(batches, "cell"):
            ids, sets = family.column("doc_id").to_numpy(), []
            for _, _, data, bounds in text_slices(family.column("text").combine_chunks()):
                words, _, _, first = hash_words(data, bounds)
                sets += [shingles(words[i:j], like.words) for i, j in zip(first, first[1:])]
            found = alike_pairs(sets, like) if len(sets) > 1 else []
            if found:
                i, j = np.array(found).T
                yield pa.RecordBatch.from_pydict({"a": ids[i], "b": ids[j]})

    return texts.sortWithinPartitions("cell").mapInArrow(join, "a bigint, b bigint")


def join_alike(docs: DataFrame, like: Likeness = Likeness(), cell_shingles: int = 4_000_000,
               id_column: str = "doc_id", text_column: str = "text", family_sets: int = 1000) -> DataFrame:
    """Per document: doc_id, n_shingles, and component_id, the smallest document
    that links lead to. Families of more than ``family_sets`` sets are split where
    possible; results don't depend on it."""
    rows = docs.select(docs[id_column].cast("bigint").alias("doc_id"), docs[text_column].alias("text"))
    sets = staged(shingle_sets(rows, like), "shingle-sets")
    same = ["n_shingles", "sum", "mixed"]
    known = sets.where("doc_id is not null and n_shingles > 0")
    first = known.groupBy(*same).agg(F.min("doc_id").alias("node"))

    family = families(known.groupBy(*same).agg(F.min(F.struct("doc_id", "spare", "hashes")).alias("first"))
                      .select("first.*"))
    family = split_large(family, rows, like, family_sets)
    family = family.unionByName(family.select(F.col("root").alias("node"), "root").distinct())
    size = first.select("node", "n_shingles")
    family = staged(family.join(size, "node"), "families")
    chunks = (family.groupBy("root").agg(F.ceil(2 * F.sum("n_shingles") / cell_shingles).cast("int").alias("chunks")))
    own = F.pmod(F.xxhash64("node"), F.col("chunks")).cast("int")
    cells = family.join(chunks, "root").withColumn("own", own).select(
        F.col("node").alias("doc_id"),
        F.explode(F.when(F.col("chunks") <= 2, F.array(F.lit(0))).otherwise(
            F.transform(F.sequence(F.lit(0), F.col("chunks") - 1),
                        lambda other: F.least("own", other) * F.col("chunks") + F.greatest("own", other)))).alias("pair"),
        "root")
    cells = cells.select("doc_id", F.struct("root", "pair").alias("cell"))
    # Families grow with the documents, so they are joined, not broadcast.
    texts = likely_among(rows, family.select("node"), "doc_id").hint("merge")
    texts = (texts.join(cells, "doc_id").select(F.xxhash64("cell.root", "cell.pair").alias("cell"), "doc_id", "text")
             .repartition("cell"))
    linked = components(_links(texts, like), "a", "b")

    component = first.join(linked, "node", "left").select(*same, F.coalesce("root", "node").alias("component"))
    return sets.join(component, same, "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
        .alias("component_id"))


def drop_alike(docs: DataFrame, like: Likeness = Likeness()) -> DataFrame:
    """The rows of ``docs`` without those that a document with a smaller id links
    to; rows with a NULL id stay."""
    joined = join_alike(docs, like)
    extra = staged(joined.where("component_id <> doc_id").select("doc_id").distinct(), "alike-documents")
    return docs.join(extra, "doc_id", "left_anti").select(*docs.columns)
