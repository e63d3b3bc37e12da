"""One bar table from the live stream and the archive.

Live bars are there within seconds; the archive's file of a day arrives a day or two
later and is authoritative. Both write to the lake: the stream its keyed batches, the
archive its typed table. A reader gets one row per bar, the archive's if there is one.
Which side arrives first, how often, or in which order makes no difference. Once the
archive has a bar, merging the stream's batches leaves the live copy out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.functions import sqltext as sq
from barlake.functions.values import integer_or_null, is_integer_text, to_micros, utc_day_of_micros
from barlake.operators.dedup import keep_first, source_rank
from barlake.operators.normalize import DEFAULT_INGESTED_AT_US, KLINE_FIELDS, distinct_lines, klines_to_silver, with_path_columns
from barlake.plans.sink import KLINES, LakePaths, load, read_stored
from barlake.streaming.ingest import STREAM_BARS, read_upserts, run_upsert_stream
from barlake.streaming.messages import KLINE_STREAM_INGEST_SQL, stream_bars

LIVE = "live_klines"
BAR = ("symbol", "interval", "ts_event")
VALUES = ("open", "high", "low", "close", "volume", "quote_volume", "trade_count", "taker_buy_volume", "taker_buy_quote_volume")


def _live_rows(messages: DataFrame) -> DataFrame:
    return stream_bars(messages).drop("is_final").withColumn("ts_date", utc_day_of_micros("ts_event"))


def run_live_bars(messages: DataFrame, lake: LakePaths, available_now: bool = True):
    """Start the stream of bar updates into the lake. It resumes where it stopped."""
    spark = messages.sparkSession

    def not_archived(live: DataFrame) -> DataFrame:
        days = live.agg(F.min("ts_date"), F.max("ts_date")).first()
        archived = read_stored(spark, lake.table(KLINES.name), KLINES).where(F.col("ts_date").between(*map(F.lit, days)))
        return live.join(archived.select(*BAR).distinct(), list(BAR), "left_anti").select(*live.columns)

    return run_upsert_stream(_live_rows(messages), lake.table(LIVE), lake.table(LIVE + "_checkpoint"), STREAM_BARS,
                             available_now, needed=not_archived)


def load_archive_bars(lines: DataFrame, lake: LakePaths, ingested_at_us: int = DEFAULT_INGESTED_AT_US) -> None:
    """Load archive bar lines. Of several lines for one bar, the first by file and
    line counts; stream messages name no market, so markets share a bar here."""
    lines = with_path_columns(distinct_lines(lines, KLINE_FIELDS).where(is_integer_text("open_time")))
    lines = lines.withColumn("_at", to_micros(integer_or_null("open_time")))
    first = keep_first(lines, ("symbol", "interval", "_at"), [F.col("file_key"), F.col("line_no")])
    load(lines.sparkSession, klines_to_silver(first, "archive", ingested_at_us), lake, "klines", by_row=True)


def current_bars(messages: DataFrame, lake: LakePaths) -> DataFrame:
    """The bar table as of now: one row per symbol, interval and time. ``messages``
    only gives the layout of live rows."""
    spark = messages.sparkSession
    layout = _live_rows(messages).withColumn("ingested_at", F.lit(0).cast("bigint")).schema
    live = read_upserts(spark, lake.table(LIVE), layout, STREAM_BARS)
    both = [rows.select(*BAR, *VALUES, "source", "trade_type") for rows in (
        read_stored(spark, lake.table(KLINES.name), KLINES), live.withColumn("trade_type", F.lit("")))]
    market = F.when(F.col("trade_type") == "spot", 1).otherwise(0)  # futures folders come first by path
    return keep_first(both[0].unionByName(both[1]), BAR, [source_rank("source"), market, F.col("trade_type")]).drop("trade_type")


# ---- reference SQL (DuckDB) -------------------------------------------------------

_TEXT = {"trade_count": sq.integer("count")} | {c: sq.decimal(c) for c in VALUES if c != "trade_count"}

LIVE_ARCHIVE_HANDOVER_SQL = f"""
WITH live AS ({KLINE_STREAM_INGEST_SQL}),
lines AS (SELECT *, {sq.path_symbol('file_key')} AS symbol, {sq.path_interval('file_key')} AS interval,
            {sq.micros(sq.integer('open_time'))} AS ts_event
          FROM minute_lines WHERE {sq.is_integer('open_time')}),
archive AS (SELECT symbol, interval, ts_event, {', '.join(f'{x} AS {c}' for c, x in _TEXT.items())}
            FROM (SELECT *, row_number() OVER (PARTITION BY symbol, interval, ts_event ORDER BY file_key, line_no) AS rn FROM lines)
            WHERE rn = 1)
SELECT {', '.join(BAR + VALUES)}, 'archive' AS source FROM archive
UNION ALL
SELECT {', '.join(BAR + VALUES)}, source FROM live l WHERE NOT EXISTS (
  SELECT 1 FROM archive a WHERE a.symbol = l.symbol AND a.interval = l.interval AND a.ts_event = l.ts_event)
"""
