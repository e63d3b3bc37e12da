"""Packing of documents into training sequences with a steady mixture of sources.

Every source is a queue of documents. Sources take turns of at most ``turn``
tokens; who is served next is the source that lags most behind its share of all
tokens, so what a window lacks of a source is carried into the following ones.
The order this gives has a closed form: a turn's due time is the part of its
source's tokens that lies before its middle. So queues need not be replayed one
window after another. Turns are put in order of due time by prefix sums over
ranges, all partitions at once, and the line of tokens is cut at every window.

Sources may be given target shares. Without them the shares are those of the whole
input, and all queues run dry together. With them the mixture holds while all sources
last; the rest goes on in the proportions of those that are left. Either way only the
last window is not full, and every token is packed exactly once.

Defined results: a NULL or empty text is a document of the end id alone. A NULL
source is a queue of its own. Rows that repeat a document id are documents of
their own. An empty table gives no rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.llm.common import row_slices, staged
from barlake.llm.token_files import map_file
from barlake.llm.tokens import encoder, vocabulary_path
from barlake.session import run_dir
from barlake.sources.filesystem import write_file

RANGE_ROWS = 50_000
PIECE_DDL = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, "
             "offset bigint, source string")


def encode_documents(docs: DataFrame, root: str, end_id: int, vocabulary: str | None = None) -> DataFrame:
    """Write each task's token ids end to end to a file under ``root``. Returns
    where each document's ids are: (row, doc_id, source, n_tokens, width, part, at)."""
    path = vocabulary_path(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(path)
        end, width = np.array([end_id], dtype=coder.dtype).tobytes(), coder.dtype.itemsize
        part = f"part-{TaskContext.get().partitionId():06d}.tokens"
        done: list[pa.RecordBatch] = []
        sizes: list[int] = []

        def chunks() -> Iterator[bytes]:
            for batch in batches:
                texts = batch.column("text")
                done.append(batch.select(["row", "doc_id", "source"]))
                for a, b in row_slices([texts.nbytes // len(texts)] * len(texts), 8 << 20):
                    ids = coder.encode(texts.slice(a, b - a).to_pylist())
                    sizes.extend(len(i) // width + 1 for i in ids)
                    yield end.join(ids) + end

        write_file(f"{root}/{part}", chunks())
        at = 0
        for batch in done:
            own, sizes = np.array(sizes[:batch.num_rows], dtype=np.int64), sizes[batch.num_rows:]
            yield pa.RecordBatch.from_pydict({
                **{c: batch.column(c) for c in batch.schema.names}, "n_tokens": own,
                "width": np.full(len(own), width, dtype=np.int32), "part": [part] * len(own),
                "at": at + np.cumsum(own) - own})
            at += int(own.sum())

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint"),
                       F.col("source").cast("string"), "text")
    return rows.mapInArrow(encode, "row bigint, doc_id bigint, source string, n_tokens bigint, width int, part string, "
                                   "at bigint")


def running_total(rows: DataFrame, amount: str, place: Column, order: list[str], within: tuple[str, ...] = ()
                  ) -> DataFrame:
    """Add ``before``: the sum of ``amount`` over all rows that come earlier.

    ``place``, from 0 to below 1, must ascend with ``order``. It cuts the rows into
    ranges; only the ranges' sums are added up in one place, so neither one long
    queue nor the whole table passes through a single task."""
    ranges = max(1, rows.count() // RANGE_ROWS)
    cut = rows.withColumn("_range", F.floor(place * ranges).cast("int"))
    keys = [*within, "_range"]
    sums = cut.groupBy(*keys).agg(F.sum(amount).alias("_sum"))
    earlier = Window.partitionBy(*within).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(*[F.col(k).alias(f"_{k}") for k in keys],
                       F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_base"))
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    own = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (cut.withColumn("_inner", F.coalesce(F.sum(amount).over(own), F.lit(0))).join(sums, same)
            .withColumn("before", F.col("_inner") + F.col("_base"))
            .drop("_range", "_inner", "_base", *[f"_{k}" for k in keys]))


def _due(totals: DataFrame, shares: dict[str, float] | None) -> tuple[Column, Column]:
    """When a turn around ``middle`` of its source's tokens is due, and the part of all
    tokens that is due before that. ``totals`` has each source's tokens."""
    if not shares:
        due = F.col("middle") / F.col("_total")
        return due, due
    if min(shares.values()) <= 0:
        raise ValueError("target shares must be above 0")
    found = {r["_source"]: r["_total"] for r in totals.where(F.col("_source").isin(*shares)).collect()}
    tokens = totals.agg(F.sum("_total")).first()[0] or 1
    speed = F.col("_total") / tokens  # a source without a target keeps its part of the input
    for source in found:
        speed = F.when(F.col("_source") == source, float(shares[source])).otherwise(speed)
    due = F.col("middle") / speed
    served = (tokens - sum(found.values())) * F.least(F.lit(1.0), due / tokens)
    for source, total in found.items():
        served = served + F.least(F.lit(float(total)), due * float(shares[source]))
    return due, F.least(served / tokens, F.lit(1 - 1e-12))


def plan_pieces(sizes: DataFrame, window: int, turn: int, shares: dict[str, float] | None = None) -> DataFrame:
    """Where each piece of each document (row, source, n_tokens) goes: row, start,
    length, sequence_id and offset."""
    shuffled = F.pmod(F.xxhash64("row"), F.lit(1 << 20)) / (1 << 20)
    queue = running_total(sizes.withColumn("_mixed", shuffled), "n_tokens", F.col("_mixed"), ["_mixed", "row"], ("source",))
    total = sizes.groupBy(F.col("source").alias("_source")).agg(F.sum("n_tokens").alias("_total"))
    start = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n_tokens") - 1, F.lit(turn).cast("bigint")))
    turns = (queue.join(total, F.col("source").eqNullSafe(F.col("_source")))
             .select("row", "n_tokens", "before", "_source", "_total", start.alias("start"))
             .withColumn("length", F.least(F.lit(turn), F.col("n_tokens") - F.col("start")))
             .withColumn("middle", F.col("before") + F.col("start") + F.col("length") / 2)
             .select("row", "start", "length", *[c.alias(n) for c, n in zip(_due(total, shares), ("due", "place"))]))
    line = running_total(staged(turns, "turns"), "length", F.col("place"), ["due", "row", "start"])
    sequence = F.explode(F.sequence(F.floor(F.col("before") / window), F.floor((F.col("before") + F.col("length") - 1) / window)))
    cut = line.withColumn("sequence_id", sequence)
    first = F.greatest("before", F.col("sequence_id") * window)
    last = F.least(F.col("before") + F.col("length"), (F.col("sequence_id") + 1) * window)
    return cut.select("row", (F.col("start") + first - F.col("before")).alias("start"), (last - first).alias("length"),
                      "sequence_id", (first - F.col("sequence_id") * window).alias("offset"))


def _describe(root: str):
    """Rows of PIECE_DDL from pieces in the order of their token files."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file = None, None
        for batch in batches:
            sums = []
            first = (batch.column("at").to_numpy() + batch.column("start").to_numpy()).tolist()
            for part, width, at, length in zip(batch.column("part").to_pylist(), batch.column("width").to_pylist(), first,
                                               batch.column("length").to_pylist()):
                if part != name:
                    name, file = part, map_file(f"{root}/{part}")
                file.seek(at * width)
                sums.append(zlib.crc32(np.frombuffer(file.read(length * width), dtype=f"<u{width}").astype("<u4")))
            columns = {c: batch.column(c) for c in ("doc_id", "start", "length", "sequence_id", "offset", "source")}
            yield pa.RecordBatch.from_pydict({
                "doc_id": columns["doc_id"], "start": columns["start"], "length": columns["length"],
                "ids_crc32": pa.array(sums, pa.int64()), "doc_tokens": batch.column("n_tokens"),
                **{c: columns[c] for c in ("sequence_id", "offset", "source")}})

    return describe


def pack(docs: DataFrame, window: int = 2048, turn: int = 512, end_id: int = 1, vocabulary: str | None = None,
         shares: dict[str, float] | None = None) -> DataFrame:
    """One row per piece of a document: which of its ids, their CRC-32 as unsigned
    32-bit integers, and their place in the sequences. The ids themselves stay in
    the token files, and only places are moved between tasks. ``shares`` gives the
    wanted part of each source in every sequence."""
    root = run_dir(docs.sparkSession, "packed-tokens")
    coded = staged(encode_documents(docs, root, end_id, vocabulary), "coded-documents")
    pieces = plan_pieces(coded.select("row", "source", "n_tokens"), window, turn, shares)
    return (coded.join(pieces, "row").repartition("part").sortWithinPartitions("part", "at", "start")
            .mapInArrow(_describe(root), PIECE_DDL))
