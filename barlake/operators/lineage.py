"""Lineage: querying, latest events, statistics, export and appending load events.

Event times are ISO 8601 text with an offset and mixed precision, so they are
compared as instants, never as text. ``seq`` records insertion order and breaks
ties between equal instants.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.sources.filesystem import write_file
from barlake.functions import sqltext as sq
from barlake.functions.values import is_integer_text
from barlake.operators.normalize import distinct_lines, with_path_columns

LINEAGE_COLUMNS = ("seq", "source", "symbol", "date", "event_type", "timestamp", "message", "metadata")
FIXED_EXPORT_COLUMNS = ("source", "symbol", "date", "event_type", "timestamp", "message")
SOURCE_PREFIX = "arcex_"


def instant(ts: str | Column = "timestamp") -> Column:
    """An ISO 8601 text time as a timestamp instant (NULL when unparsable)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return c.try_cast("timestamp")


def lineage_query(log: DataFrame, source: str = "", symbol: str = "", date: str = "", event_type: str = "",
                  start: str | None = None, end: str | None = None) -> DataFrame:
    """Events matching every non-empty filter, with ``start <= time <= end``."""
    q = log
    for name, value in (("source", source), ("symbol", symbol), ("date", date), ("event_type", event_type)):
        if value:
            q = q.where(F.col(name) == value)
    if start:
        q = q.where(instant() >= F.lit(start).cast("timestamp"))
    if end:
        q = q.where(instant() <= F.lit(end).cast("timestamp"))
    return q.select(*LINEAGE_COLUMNS)


def lineage_count(log: DataFrame, **filters) -> int:
    return lineage_query(log, **filters).count()


def lineage_latest(log: DataFrame) -> DataFrame:
    """The newest event per (source, symbol); among equal instants the first recorded.
    Written as a max over an ordered struct, so each task pre-reduces its rows."""
    best = F.max(F.struct(
        instant().alias("_t"), (-F.col("seq")).alias("_s"),
        *[F.col(c).alias(c) for c in LINEAGE_COLUMNS],
    )).alias("b")
    g = log.groupBy("source", "symbol").agg(best)
    return g.select(*[F.col(f"b.{c}").alias(c) for c in LINEAGE_COLUMNS])


def lineage_stats(log: DataFrame) -> DataFrame:
    """Event counts in total, per event type and per source, and distinct symbols.

    Every event is fanned out to one row per statistic and counted in a single
    partially aggregated pass; distinct symbols are then counted from their groups.
    """
    fan = log.select(F.explode(F.array(
        F.struct(F.lit("total").alias("dimension"), F.lit("").alias("value")),
        F.struct(F.lit("event_type").alias("dimension"), F.col("event_type").alias("value")),
        F.struct(F.lit("source").alias("dimension"), F.col("source").alias("value")),
        F.struct(F.lit("symbols").alias("dimension"), F.col("symbol").alias("value")),
    )).alias("r")).select("r.*")
    g = fan.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("n"))
    sym = F.col("dimension") == "symbols"
    out = g.groupBy("dimension", F.when(sym, F.lit("")).otherwise(F.col("value")).alias("value")).agg(
        F.sum(F.when(sym, F.lit(1)).otherwise(F.col("n"))).cast("bigint").alias("events"))
    return out


def metadata_keys(log: DataFrame, most: int = 1_000) -> list[str]:
    """Sorted union of metadata keys. They become columns, so more than ``most``
    of them raise an error."""
    keys = log.select(F.explode_outer(F.map_keys(F.from_json("metadata", "map<string,string>"))).alias("k")).where(
        F.col("k").isNotNull()).distinct()
    found = sorted(r["k"] for r in keys.limit(most + 1).collect())
    if len(found) > most:
        raise ValueError(f"more than {most} metadata keys cannot become columns")
    return found


def lineage_flat(log: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Six fixed columns, then one text column per metadata key ('' where absent).
    A key named like a fixed column gets the prefix 'metadata_'."""
    keys = metadata_keys(log) if keys is None else keys
    m = F.from_json("metadata", "map<string,string>")
    with_map = log.withColumn("_m", m)
    meta = [F.coalesce(F.try_element_at("_m", F.lit(k)), F.lit("")).alias(
        f"metadata_{k}" if k in FIXED_EXPORT_COLUMNS else k) for k in keys]
    return with_map.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in FIXED_EXPORT_COLUMNS], *meta)


def _write_arrays(folder: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Write each task's events to a file of its own, as one JSON array."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        events = (event for batch in batches for event in batch.column(0).to_pylist())
        first = next(events, None)
        if first is not None:
            file = f"{folder}/part-{TaskContext.get().partitionId():05d}.json"
            write_file(file, chain([b"[\n", first.encode()], (b",\n" + event.encode() for event in events), [b"\n]\n"]))
            yield pa.RecordBatch.from_pydict({"file": [file]})

    return write


def lineage_export(log: DataFrame, path: str, fmt: str = "jsonl") -> DataFrame:
    """Write lineage as JSON Lines (full events), JSON (the same, with an array in
    each file) or CSV (flat columns with a header). Returns what was written."""
    if fmt == "jsonl":
        out = log.select(*LINEAGE_COLUMNS)
        out.write.mode("overwrite").json(path)
    elif fmt == "json":
        out = log.select(*LINEAGE_COLUMNS)
        out.select(F.to_json(F.struct(*LINEAGE_COLUMNS)).alias("event")).mapInArrow(_write_arrays(path), "file string") \
            .write.format("noop").mode("overwrite").save()
    elif fmt == "csv":
        out = lineage_flat(log)
        out.write.mode("overwrite").option("header", True).csv(path)
    else:
        raise ValueError(f"unknown export format: {fmt}")
    return out


def sunk_events(loaded: DataFrame, data_type: str) -> DataFrame:
    """One 'sunk' event per loaded (trade_type, symbol) with that symbol's own row count."""
    return count_events(loaded.groupBy("trade_type", "symbol").agg(F.count(F.lit(1)).alias("rows")), data_type)


def count_events(counts: DataFrame, data_type: str) -> DataFrame:
    """The 'sunk' events of a load, from its row counts per market and symbol."""
    return counts.select(
        F.concat(F.lit(SOURCE_PREFIX), F.col("trade_type")).alias("source"), "symbol",
        F.lit(None).cast("string").alias("date"), F.lit("sunk").alias("event_type"), F.lit("").alias("message"),
        F.to_json(F.struct(F.col("rows"), F.lit(data_type).alias("data_type"))).alias("metadata"),
    )


def kline_load_events(kline_lines: DataFrame) -> DataFrame:
    """The 'sunk' events a load of all bar lines appends, one per symbol."""
    lines = with_path_columns(distinct_lines(kline_lines, ("open_time",)))
    return sunk_events(lines.where(is_integer_text("open_time")), "klines")


def events_with_rows(events: DataFrame) -> DataFrame:
    """Appended events with ``rows`` read back from their metadata."""
    return events.select("source", "symbol", "date", "event_type", "message",
                         F.get_json_object("metadata", "$.rows").try_cast("bigint").alias("rows"))


def stamp_events(events: DataFrame, first_seq: int, recorded_at: str) -> DataFrame:
    """Give new events a recording time and increasing sequence numbers from
    ``first_seq``, without moving them through one task."""
    return events.select(
        (F.monotonically_increasing_id() + F.lit(first_seq)).alias("seq"),
        "source", "symbol", "date", "event_type", F.lit(recorded_at).alias("timestamp"), "message", "metadata",
    )


# ---- reference SQL (DuckDB) -------------------------------------------------------

LINEAGE_QUERY_SQL = """
SELECT seq, source, symbol, date, event_type, timestamp, message, metadata FROM lineage_log
WHERE source = 'arcex_spot' AND event_type = 'sunk'
  AND TRY_CAST(timestamp AS TIMESTAMPTZ) >= TIMESTAMPTZ '2025-03-10 00:00:00+00'
  AND TRY_CAST(timestamp AS TIMESTAMPTZ) <= TIMESTAMPTZ '2025-03-20 00:00:00+00'
"""

LINEAGE_LATEST_SQL = """
SELECT seq, source, symbol, date, event_type, timestamp, message, metadata FROM (
  SELECT *, row_number() OVER (PARTITION BY source, symbol
    ORDER BY TRY_CAST(timestamp AS TIMESTAMPTZ) DESC NULLS LAST, seq) AS rn FROM lineage_log)
WHERE rn = 1
"""

LINEAGE_STATS_SQL = """
SELECT 'total' AS dimension, '' AS value, count(*) AS events FROM lineage_log
UNION ALL SELECT 'event_type', event_type, count(*) FROM lineage_log GROUP BY event_type
UNION ALL SELECT 'source', source, count(*) FROM lineage_log GROUP BY source
UNION ALL SELECT 'symbols', '', count(DISTINCT symbol) FROM lineage_log
"""

LINEAGE_APPEND_SQL = f"""
WITH l AS (
  SELECT DISTINCT file_key, line_no, {sq.path_market('file_key')} AS trade_type, {sq.path_symbol('file_key')} AS symbol
  FROM kline_lines WHERE {sq.is_integer('open_time')})
SELECT 'arcex_' || trade_type AS source, symbol, CAST(NULL AS VARCHAR) AS date, 'sunk' AS event_type, '' AS message,
  count(*) AS rows
FROM l GROUP BY trade_type, symbol
"""
