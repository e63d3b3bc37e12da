"""Structured Streaming jobs over landed stream messages.

Each job reads the landed messages as a file stream, decodes every micro-batch
statelessly, and adds its rows to a keyed Parquet table with ``foreachBatch``.
Reading the table keeps, per row key, the row that wins a fixed order (for bars:
the most trades, then the newest message), so arrival order, duplicates, late
replays and restarts all give the same rows, and copies of a row do no harm.

A batch goes into one of MERGE_EVERY slots in turn. When all slots of a level are
full, their winners are written to a slot of the next level, and only then are the
full ones used again. So every row is in a finished slot at any time: a run that
stops within a batch or a merge repeats that batch, and nothing is lost. The
number of slots grows with the logarithm of the number of batches, and each row is
rewritten once per level. The stream's checkpoint records which input files were
consumed. No watermark or state store is needed.
"""

from __future__ import annotations

import hashlib
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barlake.functions.values import utc_day_of_micros
from barlake.operators.dedup import keep_first
from barlake.plans.sink import is_file, path_exists
from barlake.session import run_dir
from barlake.sources.tables import table_path
from barlake.streaming.messages import closed_bars, mark_price_funding_rows, stream_bars


MERGE_EVERY = 8  # batches, or slots of any level


@dataclass(frozen=True)
class UpsertSpec:
    """A keyed table: row key and winning order."""

    key: tuple[str, ...]
    order: Callable[[], list[Column]]


def _bar_order() -> list[Column]:
    return [F.col("trade_count").desc_nulls_last(), F.col("msg_id").desc()]


def _first_message() -> list[Column]:
    return [F.col("msg_id").asc()]


def _last_message() -> list[Column]:
    return [F.col("msg_id").desc()]


STREAM_BARS = UpsertSpec(("symbol", "interval", "ts_event"), _bar_order)
CLOSED_BARS = UpsertSpec(("symbol", "interval", "open_time"), _first_message)
STREAM_FUNDING = UpsertSpec(("symbol", "ts_event"), _last_message)


def message_stream(spark: SparkSession, tables_dir: str, name: str = "ws_messages",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed messages as a streaming DataFrame (a folder of Parquet files
    or a single file)."""
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, path):
        folder, _, file = path.rpartition("/")
        return reader.option("pathGlobFilter", file).load(folder)
    return reader.load(path)


def _winners(rows: DataFrame, spec: UpsertSpec) -> DataFrame:
    return keep_first(rows, spec.key, [*spec.order(), F.col("ingested_at").asc()])


def add_batch(batch: DataFrame, stream_dir: str, number: int, spec: UpsertSpec,
              needed: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Write the winners of micro-batch ``number`` to their slot, and merge levels
    that are full. Merged rows that ``needed`` leaves out are not kept."""
    rows, level = _winners(batch, spec), 0
    rows.write.mode("overwrite").parquet(f"{stream_dir}/level=0/slot={number % MERGE_EVERY}")
    while (number + 1) % MERGE_EVERY == 0:
        full = batch.sparkSession.read.schema(batch.schema).parquet(f"{stream_dir}/level={level}").select(*batch.columns)
        merged = _winners(full, spec)
        level, number = level + 1, number // MERGE_EVERY
        (needed(merged) if needed else merged).write.mode("overwrite").parquet(
            f"{stream_dir}/level={level}/slot={number % MERGE_EVERY}")


def read_upserts(spark: SparkSession, table_dir: str, schema: StructType, spec: UpsertSpec) -> DataFrame:
    """The keyed table as of now: one row per key over all slots."""
    if not path_exists(spark, table_dir):
        return spark.createDataFrame([], schema)
    return _winners(spark.read.schema(schema).parquet(table_dir).select(*schema.names), spec)


def run_upsert_stream(rows: DataFrame, table_dir: str, checkpoint_dir: str,
                      spec: UpsertSpec, available_now: bool = True, process_time: str = "5 seconds",
                      needed: Callable[[DataFrame], DataFrame] | None = None):
    """Start the micro-batch upsert. With ``available_now`` it processes what has
    landed and stops; otherwise it triggers every ``process_time``. ``needed`` may
    leave out rows when batches are merged (see ``add_batch``)."""

    stream = hashlib.sha256(checkpoint_dir.encode()).hexdigest()[:12]  # another checkpoint counts its batches anew

    def handle(batch: DataFrame, epoch_id: int) -> None:
        stamped = batch.withColumn("ingested_at", F.lit(int(time.time() * 1_000_000)).cast("bigint"))
        add_batch(stamped, f"{table_dir}/stream={stream}", epoch_id, spec, needed)

    writer = rows.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=process_time)
    return writer.start()


def _run(spark: SparkSession, rows: DataFrame, spec: UpsertSpec, table_dir: str | None,
         checkpoint_dir: str | None) -> DataFrame:
    base = run_dir(spark, "stream")
    table_dir = table_dir or base + "/table"
    checkpoint_dir = checkpoint_dir or base + "/checkpoint"
    q = run_upsert_stream(rows, table_dir, checkpoint_dir, spec)
    q.awaitTermination()
    return read_upserts(spark, table_dir, rows.withColumn("ingested_at", F.lit(0).cast("bigint")).schema, spec)


def kline_stream_ingest(spark: SparkSession, tables_dir: str, table_dir: str | None = None,
                        checkpoint_dir: str | None = None) -> DataFrame:
    """Stream bar updates into the bar table, one row per (symbol, interval,
    ts_event) holding the update with the most trades. Returns the table."""
    rows = stream_bars(message_stream(spark, tables_dir)).drop("is_final")
    rows = rows.withColumn("ts_date", utc_day_of_micros("ts_event"))
    return _run(spark, rows, STREAM_BARS, table_dir, checkpoint_dir)


def stream_closed_bars(spark: SparkSession, tables_dir: str, table_dir: str | None = None,
                       checkpoint_dir: str | None = None) -> DataFrame:
    """Each bar once, from its final update (the first such message)."""
    rows = closed_bars(message_stream(spark, tables_dir))
    rows = rows.withColumn("ts_date", utc_day_of_micros(F.try_multiply(F.col("open_time"), F.lit(1000))))
    return _run(spark, rows, CLOSED_BARS, table_dir, checkpoint_dir)


def mark_price_stream_funding(spark: SparkSession, tables_dir: str, table_dir: str | None = None,
                              checkpoint_dir: str | None = None) -> DataFrame:
    """Stream mark-price updates into funding rows, one per (symbol, ts_event),
    the newest message winning."""
    rows = mark_price_funding_rows(message_stream(spark, tables_dir))
    return _run(spark, rows, STREAM_FUNDING, table_dir, checkpoint_dir)
