"""The prefix trie of conversations: which openings they share, and what training
on each shared turn once would save.

A node is a distinct sequence of first turns, told by a digest that chains the
digests of its turns. Texts are hashed where they are read and never move. A
count-min sketch of all prefixes screens them: an estimate of one proves that a
conversation is alone from there on, so the rest of its path is written down where it
stands. Only prefixes that may be shared are grouped, exactly. Sums over subtrees are
sums over the conversations that pass through a node: each node's own figure travels
with the smallest conversation in it, so a frequent opening is summed in each task first.

The sketch holds one bit per cell ("seen twice") and travels to the tasks. ``most_bits``
bounds its size; with more prefixes than it can tell apart, more take the exact way.

Defined results: turns are ordered by number, NULL first, those with equal numbers by
content. A NULL role or text is empty. Turns without a conversation id are left out.
Repeated turns count as they stand. Other columns are ignored. The digests of one
conversation (about 40 bytes a turn) are held together in a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.common import staged

ROOT = bytes(16)
BLOCK_BITS = 20  # cells of the sketch that one task counts at a time
IDS_AT_ONCE = 10_000
NODE = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]


@dataclass
class Trie:
    """``shared``: the nodes that were grouped, with their digest as ``node``.
    ``tails``: nodes of a single conversation each. ``ends``: the conversations that
    end at a shared node. The text of a node is that of turn ``depth`` of its conv_id."""

    shared: DataFrame
    tails: DataFrame
    ends: DataFrame

    @property
    def nodes(self) -> DataFrame:
        return self.shared.select(*NODE).unionByName(self.tails.select(*NODE))


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Per conversation the digest of each prefix, and the words of its last text."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    content = F.concat_ws(":", F.octet_length(role).cast("string"), F.concat(role, text))
    turn = F.struct("turn", F.unhex(F.md5(content.cast("binary"))).alias("digest"),
                    F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"))
    rows = turns.select("conv_id", turn.alias("own"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    whole = (rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("own")).alias("own"))
             .select("conv_id", F.col("own.digest").alias("digest"), F.col("own.words").alias("words")))

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = []
            for digests in batch.column("digest").to_pylist():
                last, path = ROOT, []
                for digest in digests:
                    last = hashlib.blake2b(last + digest, digest_size=16).digest()
                    path.append(last)
                paths.append(path)
            yield batch.set_column(1, "digest", pa.array(paths, pa.list_(pa.binary())))

    return staged(whole.mapInArrow(chain, "conv_id bigint, digest array<binary>, words array<int>"), "conversation-paths")


def _cells(column: pa.ListArray, bits: int) -> np.ndarray:
    """The two cells of every digest in a column of paths."""
    data = b"".join(column.flatten().to_pylist())
    return (np.frombuffer(data, dtype="<u8").reshape(-1, 2) >> np.uint64(64 - bits)).T


def _sketch(paths: DataFrame, most_bits: int) -> tuple[int, Broadcast]:
    """For each cell whether two prefixes fell into it."""
    turns = paths.agg(F.sum(F.size("digest"))).first()[0] or 0
    bits = min(max(BLOCK_BITS, (8 * turns).bit_length()), most_bits)
    blocks = 1 << (bits - BLOCK_BITS)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, found = [], []
            for k, cells in enumerate(_cells(batch.column(0), bits)):
                cells, count = np.unique(cells, return_counts=True)
                cells = np.repeat(cells, np.minimum(count, 2))
                cuts = np.searchsorted(cells >> np.uint64(BLOCK_BITS), np.arange(blocks + 1))
                for b in np.flatnonzero(np.diff(cuts)).tolist():
                    own.append(k * blocks + b)
                    found.append((cells[cuts[b]:cuts[b + 1]] & np.uint64((1 << BLOCK_BITS) - 1)).astype("<u4").tobytes())
            yield pa.RecordBatch.from_pydict({"block": pa.array(own, pa.int32()), "cells": pa.array(found, pa.binary())})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, once, twice = None, None, None

        def done() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"block": pa.array([last], pa.int32()), "twice": [np.packbits(twice).tobytes()]})

        for batch in batches:
            for block, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if block != last:
                    if last is not None:
                        yield done()
                    last, once, twice = block, np.zeros(1 << BLOCK_BITS, dtype=bool), np.zeros(1 << BLOCK_BITS, dtype=bool)
                cells, times = np.unique(np.frombuffer(data, dtype="<u4"), return_counts=True)
                twice[cells[(times > 1) | once[cells]]] = True
                once[cells] = True
        if last is not None:
            yield done()

    sent = paths.select("digest").mapInArrow(spread, "block int, cells binary")
    table = np.zeros((2 * blocks, (1 << BLOCK_BITS) // 8), dtype=np.uint8)
    for row in sent.repartition("block").sortWithinPartitions("block").mapInArrow(count, "block int, twice binary").toLocalIterator():
        table[row.block] = np.frombuffer(row.twice, dtype=np.uint8)
    return bits, paths.sparkSession.sparkContext.broadcast(table.reshape(2, -1))


def _screened(paths: DataFrame, most_bits: int) -> DataFrame:
    """Per conversation its number of turns, and the root and leading prefixes that
    others may share, with the words of each."""
    bits, sketch = _sketch(paths, most_bits)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("digest")
            cells = _cells(column, bits)
            maybe = np.ones(cells.shape[1], dtype=np.uint8)
            for seen, own in zip(sketch.value, cells):
                maybe &= seen[own >> np.uint64(3)] >> (7 - (own & np.uint64(7))).astype(np.uint8)
            alone = np.append(np.flatnonzero(maybe == 0), len(maybe))
            size = np.asarray(pa.compute.list_value_length(column))
            begin = np.cumsum(size) - size
            held = np.minimum(alone[np.searchsorted(alone, begin)] - begin, size)
            paths = [[ROOT, *p[:n]] for p, n in zip(column.to_pylist(), held.tolist())]
            words = [[0, *w[:n]] for w, n in zip(batch.column("words").to_pylist(), held.tolist())]
            yield pa.RecordBatch.from_pydict({
                "conv_id": batch.column("conv_id"), "turns": pa.array(size, pa.int32()), "held": pa.array(held, pa.int32()),
                "path": pa.array(paths, pa.list_(pa.binary())), "words": pa.array(words, pa.list_(pa.int32()))})

    return staged(paths.mapInArrow(split, "conv_id bigint, turns int, held int, path array<binary>, words array<int>"), "screened-paths")


def _subtree_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What a conversation adds to each node that it passes: the leaf it stands for,
    and the savings of the nodes below that it is the smallest conversation of."""
    for batch in batches:
        nodes, leaves, saved = [], [], []
        for path, leaf, own in zip(*(batch.column(c).to_pylist() for c in ("path", "leaf", "own"))):
            sums = np.zeros(len(path), dtype=np.int64)
            for node in own or ():
                sums[node["depth"]] += node["saves"]
            nodes += path
            leaves += [int(leaf)] * len(path)
            saved.append(np.cumsum(sums[::-1])[::-1])
        yield pa.RecordBatch.from_pydict({"node": pa.array(nodes, pa.binary()), "leaves": pa.array(leaves, pa.int64()),
                                          "saved": np.concatenate(saved) if saved else pa.array([], pa.int64())})


def build(turns: DataFrame, conversations: DataFrame | None = None, most_bits: int = 27) -> Trie:
    """The trie of ``turns`` (conv_id, turn, role, text). ``conversations`` may name
    further conv_ids, which have no turns."""
    paths = _screened(_paths(turns, conversations), most_bits)
    tails = paths.where("turns > held").withColumn("parent", F.element_at("path", -1))

    before = F.concat(F.array(F.lit(None).cast("binary")), F.slice("path", 1, F.size("path") - 1))
    steps = paths.select("conv_id", "turns", F.posexplode(F.arrays_zip(
        F.col("path").alias("node"), before.alias("parent"), "words")).alias("depth", "at"))
    grouped = steps.groupBy("at.node", "at.parent", "at.words", "depth").agg(
        F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id"))
    grouped = staged(grouped, "shared-prefixes")
    children = (grouped.where("depth > 0").select("parent").unionByName(tails.select("parent"))
                .groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children")))
    grouped = staged(grouped.join(children, "node", "left").fillna(0, ["n_children"]), "shared-prefixes")

    saves = (F.col("n_convs") - 1) * F.col("words")
    own = grouped.where((saves > 0) | (F.col("n_children") == 0)).groupBy("conv_id").agg(
        F.collect_list(F.struct("depth", saves.alias("saves"))).alias("own"), F.max(F.col("n_children") == 0).alias("childless"))
    parts = paths.join(own, "conv_id", "left").select(
        "path", ((F.col("turns") > F.col("held")) | F.coalesce("childless", F.lit(False))).alias("leaf"), "own")
    sums = (parts.where("leaf OR own IS NOT NULL").mapInArrow(_subtree_parts, "node binary, leaves bigint, saved bigint")
            .groupBy("node").agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens")))

    smallest = grouped.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    shared = grouped.join(sums, "node").join(smallest, "parent", "left").withColumn("depth", F.col("depth").cast("bigint"))
    one = F.lit(1).cast("bigint")
    depths = F.explode(F.sequence(F.col("held") + 1, "turns"))
    alone = tails.join(smallest, "parent").select("conv_id", "turns", "held", "parent_conv_id", depths.alias("depth")).select(
        "conv_id", F.col("depth").cast("bigint").alias("depth"),
        F.when(F.col("depth") == F.col("held") + 1, F.col("parent_conv_id")).otherwise(F.col("conv_id")).alias("parent_conv_id"),
        one.alias("n_convs"), (F.col("depth") < F.col("turns")).cast("bigint").alias("n_children"), one.alias("n_leaves"),
        F.lit(0).cast("bigint").alias("saved_tokens"))
    ends = paths.where("turns = held").select(F.element_at("path", -1).alias("node"), "conv_id")
    return Trie(shared.select("node", *NODE), alone, ends)


def with_end_digests(trie: Trie) -> DataFrame:
    """All nodes with ``ends_sha256``: the hash of the comma-joined, ascending ids of
    the conversations that end there. It tells whether two tries hold the same ones."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = None, None
        for batch in batches:
            nodes, found = [], []
            for node, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if node != last:
                    if last is not None:
                        nodes.append(last)
                        found.append(state.hexdigest())
                    last, state = node, hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            yield pa.RecordBatch.from_pydict({"node": pa.array(nodes, pa.binary()), "ends_sha256": pa.array(found, pa.string())})
        if last is not None:
            yield pa.RecordBatch.from_pydict({"node": [last], "ends_sha256": [state.hexdigest()]})

    # The ids of a frequent conversation are joined in many tasks, and only hashed in one.
    some = trie.ends.groupBy("node", F.floor(F.col("conv_id") / IDS_AT_ONCE).alias("part")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    ends = some.repartition("node").sortWithinPartitions("node", "part").mapInArrow(digest, "node binary, ends_sha256 string")
    none = F.sha2(F.lit("").cast("binary"), 256)
    shared = trie.shared.join(ends, "node", "left").select(*NODE, F.coalesce("ends_sha256", none).alias("ends_sha256"))
    own = F.when(F.col("n_children") == 0, F.sha2(F.col("conv_id").cast("string").cast("binary"), 256)).otherwise(none)
    return shared.unionByName(trie.tails.select(*NODE, own.alias("ends_sha256")))
