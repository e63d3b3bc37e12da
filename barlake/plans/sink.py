"""Loading Bronze rows into the Silver tables.

A load replaces exactly the (series, day) slices it brings and keeps every other
stored row, so rerunning a load gives the same table. Tables are plain Parquet
partitioned by market, interval or kind, and day (not by symbol, which would
make thousands of tiny files); a load rewrites only the partitions it touches,
with dynamic partition overwrite.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.functions import sqltext as sq
from barlake.functions.archive import path_parts
from barlake.functions.values import integer_or_null, is_integer_text, to_micros, utc_day_of_micros
from barlake.operators import lineage as lineage_ops
from barlake.operators.contracts import kline_contract_gate
from barlake.operators.dedup import keep_first, source_rank
from barlake.operators import normalize as normalize_sql
from barlake.operators.normalize import (
    DEFAULT_INGESTED_AT_US,
    FUNDING_TABLE_DDL,
    KLINE_TABLE_DDL,
    TRADE_TABLE_DDL,
    agg_trades_to_silver,
    archive_agg_trades,
    archive_funding,
    archive_raw_trades,
    distinct_lines,
    funding_to_silver,
    klines_to_silver,
    with_path_columns,
)
from barlake.session import run_dir
from barlake.sources.files import (
    AGG_TRADE_FIELDS,
    BAR_FIELDS,
    FILLED_AGG_TRADE_FIELDS,
    FILLED_FUNDING_FIELDS,
    FUNDING_FIELDS,
    TRADE_FIELDS,
    zip_csv_scan,
)
from barlake.sources.rest import rest_agg_trade_decode, rest_funding_text, rest_kline_decode


@dataclass(frozen=True)
class TableSpec:
    """A Silver table: schema, partition columns, the columns of one replaceable
    slice (series key plus day), and what tells two rows of a slice apart."""

    name: str
    ddl: str
    partition_cols: tuple[str, ...]
    slice_cols: tuple[str, ...]
    row_cols: tuple[str, ...] = ("ts_event",)


KLINES = TableSpec("klines", KLINE_TABLE_DDL, ("trade_type", "interval", "ts_date"),
                   ("trade_type", "symbol", "interval", "ts_date"))
TRADES = TableSpec("aggTrades", TRADE_TABLE_DDL, ("trade_type", "ts_date"),
                   ("trade_type", "symbol", "data_type", "ts_date"), ("ts_event", "trade_id"))
FUNDING = TableSpec("fundingRate", FUNDING_TABLE_DDL, ("trade_type", "ts_date"), ("trade_type", "symbol", "ts_date"))

DLQ_DDL = "symbol string, data_type string, error string, ingested_at bigint, source string"
LINEAGE_DDL = ("seq bigint, source string, symbol string, date string, event_type string, timestamp string, "
               "message string, metadata string")


# ---- incoming rows -------------------------------------------------------------

def klines_incoming(kline_lines: DataFrame, rest_pages: DataFrame | None = None,
                    ingested_at_us: int = DEFAULT_INGESTED_AT_US, dedup_lines: bool = True) -> DataFrame:
    """Archive bar lines (headers dropped) and filled REST bars as typed rows."""
    lines = distinct_lines(kline_lines, normalize_sql.KLINE_FIELDS) if dedup_lines else kline_lines
    lines = with_path_columns(lines.where(is_integer_text("open_time")))
    incoming = klines_to_silver(lines, "archive", ingested_at_us)
    if rest_pages is not None:
        filled = klines_to_silver(rest_kline_decode(rest_pages), "api_filled", ingested_at_us)
        incoming = incoming.unionByName(filled)
    return incoming


def agg_trades_incoming(agg_trade_lines: DataFrame, rest_pages: DataFrame | None = None,
                        ingested_at_us: int = DEFAULT_INGESTED_AT_US) -> DataFrame:
    """Archive aggregate-trade lines and filled REST trades as typed trade rows."""
    incoming = archive_agg_trades(agg_trade_lines, ingested_at_us)
    if rest_pages is not None:
        filled = agg_trades_to_silver(rest_agg_trade_decode(rest_pages), "api_filled", ingested_at_us)
        incoming = incoming.unionByName(filled)
    return incoming


def raw_trades_incoming(trade_lines: DataFrame, ingested_at_us: int = DEFAULT_INGESTED_AT_US) -> DataFrame:
    return archive_raw_trades(trade_lines, ingested_at_us)


def funding_incoming(funding_lines: DataFrame, rest_pages: DataFrame | None = None,
                     ingested_at_us: int = DEFAULT_INGESTED_AT_US) -> DataFrame:
    """Monthly funding lines and filled REST funding as typed funding rows."""
    incoming = archive_funding(funding_lines, ingested_at_us)
    if rest_pages is not None:
        pages = rest_funding_text(rest_pages).withColumn("symbol", F.col("page_symbol"))
        filled = funding_to_silver(pages, "api_filled", ingested_at_us)
        incoming = incoming.unionByName(filled)
    return incoming


# ---- replacing slices ------------------------------------------------------------

def same_values(left: DataFrame, right: DataFrame, columns: tuple[str, ...]) -> Column:
    """Equality on all columns that also holds where both sides are NULL."""
    return reduce(Column.__and__, [left[c].eqNullSafe(right[c]) for c in columns])


def replace_slices(stored: DataFrame, incoming: DataFrame, slice_cols: tuple[str, ...],
                   slices: DataFrame | None = None) -> DataFrame:
    """Stored rows of slices the load does not bring, unchanged, plus every
    incoming row. The distinct incoming slices are few and small; pass
    ``slices`` when a cheaper plan than the full incoming rows yields them."""
    slices = (incoming if slices is None else slices).select(*slice_cols).distinct()
    kept = stored.join(slices, same_values(stored, slices, slice_cols), "left_anti").select(*stored.columns)
    return kept.unionByName(incoming.select(*stored.columns))


def merge_rows(stored: DataFrame, incoming: DataFrame, spec: TableSpec) -> DataFrame:
    """All stored and incoming rows, one for each row key: by source precedence,
    then the newest load. Nothing is displaced but other copies of the same row."""
    order = [source_rank("source"), F.col("ingested_at").desc_nulls_last(), F.xxhash64(*stored.columns)]
    return keep_first(stored.unionByName(incoming.select(*stored.columns)), [*spec.slice_cols, *spec.row_cols], order)


def touched_partitions(incoming: DataFrame, partition_cols: tuple[str, ...]) -> Column:
    """A filter on literal partition values, which Spark applies to folders before
    it reads any file. There are as many values as partitions to rewrite."""
    *outer, last = partition_cols
    rows = incoming.groupBy(*outer).agg(F.collect_set(last).alias("values"), F.count_if(F.col(last).isNull()).alias("none"))
    found = F.lit(False)
    for row in rows.collect():
        inner = F.col(last).isin(row["values"])
        if row["none"]:
            inner = inner | F.col(last).isNull()
        found = found | reduce(Column.__and__, [F.col(c).eqNullSafe(F.lit(row[c])) for c in outer], inner)
    return found


def klines_incoming_slices(kline_lines: DataFrame, rest_pages: DataFrame | None = None) -> DataFrame:
    """The (trade_type, symbol, interval, ts_date) slices a bar load brings,
    from the path and open time alone: no line dedup and no price parsing."""
    lines = with_path_columns(kline_lines.select("file_key", "open_time").where(is_integer_text("open_time")))
    day = utc_day_of_micros(to_micros(integer_or_null("open_time")))
    out = lines.select("trade_type", "symbol", F.coalesce("interval", F.lit("")).alias("interval"), day.alias("ts_date"))
    if rest_pages is not None:
        bars = rest_kline_decode(rest_pages)
        out = out.unionByName(bars.select("trade_type", "symbol", F.coalesce("interval", F.lit("")).alias("interval"),
                                          utc_day_of_micros(to_micros(integer_or_null("open_time"))).alias("ts_date")))
    return out.distinct()


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.getFileStatus(p).isFile())


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a staging folder this run created."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def new_folder_beside(spark: SparkSession, path: str) -> str:
    """Make an empty folder with a unique name next to ``path``."""
    fs, p = _fs_path(spark, f"{path.rstrip('/')}.{uuid.uuid4().hex}.tmp")
    fs.mkdirs(p)
    return fs.makeQualified(p).toString()


def move_into_place(spark: SparkSession, folder: str, path: str) -> None:
    """Give a folder that this run made its final name, which must be free."""
    fs, target = _fs_path(spark, path)
    if fs.exists(target) or not fs.rename(_fs_path(spark, folder)[1], target):
        raise FileExistsError(f"cannot move {folder} to {path}")


def read_stored(spark: SparkSession, table_dir: str, spec: TableSpec) -> DataFrame:
    """The stored table with its declared schema (partition values are never
    inferred, and an empty interval is stored as a folder without a value)."""
    if path_exists(spark, table_dir):
        columns = [f.split()[0] for f in spec.ddl.split(", ")]
        return spark.read.schema(spec.ddl).parquet(table_dir).select(*columns).fillna("", ["interval"])
    return spark.createDataFrame([], spec.ddl)


def load_into_table(spark: SparkSession, incoming: DataFrame, table_dir: str, spec: TableSpec, by_row: bool = False
                    ) -> DataFrame:
    """Replace the incoming slices in a partitioned Parquet table, or with ``by_row``
    only the incoming rows, for loads that may bring part of a day.

    Only the partitions holding incoming rows are read, merged and rewritten, in
    one step: Spark writes new partitions beside the table and puts them in the
    place of the old ones at the end, so a load that fails before that changes
    nothing. Into a new table rows go straight; otherwise they are staged, since
    they are read once for their slices and once for their values. One writer per
    table is assumed; the load is idempotent, not atomic. Returns the number of
    incoming rows per market and symbol.
    """
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    columns = [f.split()[0] for f in spec.ddl.split(", ")]
    rows, staging = incoming.select(*columns), None
    if by_row or path_exists(spark, table_dir):
        staging = run_dir(spark, f"staging-{spec.name}")
        rows.write.parquet(staging)
        incoming = spark.read.schema(spec.ddl).parquet(staging)
        stored = read_stored(spark, table_dir, spec).where(touched_partitions(incoming, spec.partition_cols))
        rows = merge_rows(stored, incoming, spec) if by_row else replace_slices(stored, incoming, spec.slice_cols)
    # Rebalance groups rows by partition value but lets adaptive execution
    # split a hot partition (one liquid symbol's day) over several tasks.
    (rows.hint("rebalance", *spec.partition_cols)
     .sortWithinPartitions(*spec.partition_cols, "symbol", "ts_event")
     .write.mode("overwrite").partitionBy(*spec.partition_cols).parquet(table_dir))
    loaded = incoming if staging else read_stored(spark, table_dir, spec)
    counts = loaded.groupBy("trade_type", "symbol").agg(F.count(F.lit(1)).alias("rows"))
    counts = spark.createDataFrame(counts.collect(), counts.schema)  # one row per symbol
    if staging:
        remove_own_folder(spark, staging)
    return counts


def append_lineage(spark: SparkSession, events: DataFrame, lineage_dir: str, recorded_at: str | None = None) -> DataFrame:
    """Append events to the lineage table with a recording time and sequence
    numbers after the stored ones. Returns the appended rows."""
    recorded_at = recorded_at or dt.datetime.now(dt.timezone.utc).isoformat()
    first = 0
    if path_exists(spark, lineage_dir):
        top = spark.read.schema(LINEAGE_DDL).parquet(lineage_dir).agg(F.max("seq")).first()[0]
        first = 0 if top is None else int(top) + 1
    stamped = lineage_ops.stamp_events(events, first, recorded_at)
    stamped.write.mode("append").parquet(lineage_dir)
    return stamped


def dead_letters(errors: DataFrame, data_type: str, ingested_at_ms: int, source: str = "sink_silver") -> DataFrame:
    """One dead-letter row per unreadable file: ``<file name>: <error>``.
    ``errors`` holds ``path`` and a non-empty ``error``."""
    parts = path_parts("path")
    return errors.select(
        parts["symbol"].alias("symbol"), F.lit(data_type).alias("data_type"),
        F.concat(parts["file_name"], F.lit(": "), F.col("error")).alias("error"),
        F.lit(ingested_at_ms).cast("bigint").alias("ingested_at"), F.lit(source).alias("source"),
    )


def lake_summary(spark: SparkSession, lake: LakePaths) -> DataFrame:
    """Rows, unusable values and first and last time per series, source and day of
    all fact tables."""
    value = {KLINES: "close", TRADES: "price", FUNDING: "funding_rate"}
    rows = [read_stored(spark, lake.table(spec.name), spec).select(
        "data_type", "trade_type", "symbol", "interval", "source", "ts_date", "ts_event", F.col(c).alias("value"))
        for spec, c in value.items()]
    return reduce(DataFrame.unionByName, rows).groupBy(
        "data_type", "trade_type", "symbol", "interval", "source", "ts_date").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("value").isNull()).alias("null_values"),
        F.min("ts_event").alias("first_ts_event"), F.max("ts_event").alias("last_ts_event"))


@dataclass(frozen=True)
class LakePaths:
    """Folders of the lake's tables."""

    root: str

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"


#: Per kind of data: its table and the typed rows of its archive lines and filled pages.
TABLES = {"klines": KLINES, "aggTrades": TRADES, "trades": TRADES, "fundingRate": FUNDING}


def load(spark: SparkSession, incoming: DataFrame, lake: LakePaths, data_type: str, errors: DataFrame | None = None,
         ingested_at_us: int = DEFAULT_INGESTED_AT_US, by_row: bool = False) -> DataFrame:
    """Load typed rows of one kind, append one 'sunk' event per symbol with its
    own row count, and one dead letter per unreadable file. Aggregate and raw
    trades share a table and never replace each other. Returns the table as stored
    after the load."""
    spec = TABLES[data_type]
    counts = load_into_table(spark, incoming, lake.table(spec.name), spec, by_row)
    append_lineage(spark, lineage_ops.count_events(counts, data_type), lake.table("lineage"))
    if errors is not None:
        dead_letters(errors, data_type, ingested_at_us // 1000).write.mode("append").parquet(lake.table("dlq"))
    return read_stored(spark, lake.table(spec.name), spec)


def gated_kline_load(spark: SparkSession, kline_lines: DataFrame, lake: LakePaths,
                     ingested_at_us: int = DEFAULT_INGESTED_AT_US) -> DataFrame:
    """Load only the bar lines that pass the bar contract; quarantined lines go
    to the 'quarantine' table with their reasons. Returns the verdicts."""
    verdicts = kline_contract_gate(kline_lines, keep_fields=True)
    staging = run_dir(spark, "gate")
    verdicts.write.mode("overwrite").parquet(staging)
    verdicts = spark.read.parquet(staging)
    verdicts.where(F.col("status") == "quarantined").write.mode("append").parquet(lake.table("quarantine"))
    accepted = verdicts.where(F.col("status") == "accepted")
    incoming = klines_to_silver(with_path_columns(accepted), "archive", ingested_at_us)
    load(spark, incoming, lake, "klines")
    return verdicts.select("file_key", "line_no", "status", "reasons")


def read_dead_letters(spark: SparkSession, lake: LakePaths) -> DataFrame:
    path = lake.table("dlq")
    return spark.read.schema(DLQ_DDL).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], DLQ_DDL)


#: Per kind of data: the fields of its archive files, the step from lines to typed rows, the columns of
#: its filled files, and the step from those.
FILE_FORMATS = {
    "klines": (BAR_FIELDS, klines_incoming, BAR_FIELDS, klines_to_silver),
    "aggTrades": (AGG_TRADE_FIELDS, archive_agg_trades, FILLED_AGG_TRADE_FIELDS, agg_trades_to_silver),
    "trades": (TRADE_FIELDS, archive_raw_trades, None, None),
    "fundingRate": (FUNDING_FIELDS, archive_funding, FILLED_FUNDING_FIELDS, funding_to_silver),
}


def load_files(spark: SparkSession, files: DataFrame, lake: LakePaths, data_type: str, filled: DataFrame | None = None,
               ingested_at_us: int = DEFAULT_INGESTED_AT_US, by_row: bool = False) -> DataFrame:
    """Load archive zips of one kind, and filled CSV files where given.

    ``files`` has path and optionally content, ``filled`` the filled rows with
    their path. A file that cannot be read to its end loads nothing and becomes a
    dead letter. Returns the table as stored after the load."""
    fields, to_rows, _, fill_to_rows = FILE_FORMATS[data_type]
    staging = run_dir(spark, "file-scan")
    zip_csv_scan(files, fields).write.parquet(staging)
    scanned = spark.read.parquet(staging)
    errors = scanned.where(F.col("error").isNotNull()).select("path", "error")
    lines = scanned.where(F.col("error").isNull()).withColumnRenamed("path", "file_key")
    # Lines can only be repeated where a file is given twice.
    repeated = scanned.where(F.col("line_no") == 1).groupBy("path").count().where(F.col("count") > 1)
    incoming = to_rows(lines, ingested_at_us=ingested_at_us, dedup_lines=not repeated.isEmpty())
    if filled is not None and fill_to_rows:
        rows = fill_to_rows(with_path_columns(filled, "path"), "api_filled", ingested_at_us)
        incoming = incoming.unionByName(rows)
    table = load(spark, incoming, lake, data_type, errors, ingested_at_us, by_row)
    remove_own_folder(spark, staging)
    return table


# ---- reference SQL (DuckDB) -------------------------------------------------------

_AS_OF = "1746057600000000"

SINK_KLINES_SQL = "WITH " + normalize_sql.ARCHIVE_KLINES_CTE + f""",
rb AS (
  SELECT trade_type, symbol, interval, unnest(json_extract(body, '$[*]')) AS b FROM rest_pages
  WHERE venue = 'main' AND data_type = 'klines' AND http_status = 200 AND json_valid(body)
    AND json_type(body) = 'ARRAY'),
incoming AS (
  SELECT ts_event, open, high, low, close, volume, quote_volume, trade_count, taker_buy_volume,
    taker_buy_quote_volume, 'archive' AS source, trade_type, symbol, interval FROM kl
  UNION ALL
  SELECT {sq.micros(sq.integer("json_extract_string(b, '$[0]')"))}, {sq.decimal("json_extract_string(b, '$[1]')")},
    {sq.decimal("json_extract_string(b, '$[2]')")}, {sq.decimal("json_extract_string(b, '$[3]')")},
    {sq.decimal("json_extract_string(b, '$[4]')")}, {sq.decimal("json_extract_string(b, '$[5]')")},
    {sq.decimal("json_extract_string(b, '$[7]')")}, {sq.integer("json_extract_string(b, '$[8]')")},
    {sq.decimal("json_extract_string(b, '$[9]')")}, {sq.decimal("json_extract_string(b, '$[10]')")},
    'api_filled', trade_type, symbol, interval FROM rb),
typed AS (
  SELECT ts_event, {_AS_OF} AS ts_recv, open, high, low, close, volume, quote_volume, trade_count, taker_buy_volume,
    taker_buy_quote_volume, source, {sq.exchange('trade_type')} AS exchange, trade_type, symbol,
    coalesce(interval, '') AS interval, 'klines' AS data_type, {_AS_OF} AS ingested_at,
    {sq.day_of_micros('ts_event')} AS ts_date
  FROM incoming)
SELECT * FROM kline_store s
WHERE NOT EXISTS (SELECT 1 FROM typed t WHERE t.trade_type = s.trade_type AND t.symbol = s.symbol
                  AND t.interval = s.interval AND t.ts_date = s.ts_date)
UNION ALL
SELECT * FROM typed
"""

# Filled REST bars alone, with the metadata tail.
SILVER_METADATA_SQL = f"SELECT * FROM ({SINK_KLINES_SQL.split('SELECT * FROM kline_store s')[0]} SELECT * FROM typed) " \
                      "WHERE source = 'api_filled'"
