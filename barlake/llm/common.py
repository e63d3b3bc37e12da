"""Small helpers that the operators of this package share."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.session import run_dir


def staged(df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    """Write a table that several steps read to the shared work folder, and read
    it back. This cuts the lineage, so a lost executor costs no recomputation."""
    spark: SparkSession = df.sparkSession
    path = run_dir(spark, name)
    writer = df.write.partitionBy(partition_by) if partition_by else df.write
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def likely_among(rows: DataFrame, ids: DataFrame, key: str, most_bits: int = 1 << 27) -> DataFrame:
    """The rows whose ``key`` is among ``ids``, a table of one column, and a few
    others. Only a bitmap of hashed ids is sent around, of ``most_bits`` at most, so
    an exact join that follows exchanges few of the other rows' texts."""
    bits = min(most_bits, 1 << max(15, (16 * ids.count()).bit_length()))

    def place(column):
        return F.pmod(F.xxhash64(column), F.lit(bits))

    part, bit = free_name(rows, "part"), free_name(rows, "bits")
    at = place(ids.columns[0])
    bitmap = ids.groupBy(F.shiftright(at, 15).alias(part)).agg(F.bitmap_construct_agg(at.bitwiseAND(F.lit(32767))).alias(bit))
    at = place(key)
    inside = at.bitwiseAND(F.lit(32767)).cast("int")
    byte = F.conv(F.hex(F.substring(bit, F.shiftright(inside, 3) + 1, F.lit(1))), 16, 10).cast("int")
    hit = F.getbit(byte, inside.bitwiseAND(F.lit(7))) == 1
    return rows.join(F.broadcast(bitmap), F.shiftright(at, 15) == F.col(part)).where(hit).select(*rows.columns)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def row_slices(sizes, most: int) -> Iterator[tuple[int, int]]:
    """Cut rows of the given sizes into (start, end) runs of about ``most``."""
    start, held = 0, 0
    for i, size in enumerate(sizes):
        if i > start and held + size > most:
            yield start, i
            start, held = i, 0
        held += size
    if start < len(sizes):
        yield start, len(sizes)


def groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Successive rows with equal ``key``, from batches that are sorted by it."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        keys = batch.column(key).to_pylist()
        start = 0
        for i, k in enumerate(keys):
            if (held or i > start) and k != last:
                if i > start:
                    held.append(batch.slice(start, i - start))
                yield pa.Table.from_batches(held)
                held, start = [], i
            last = k
        if start < len(keys):
            held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)
