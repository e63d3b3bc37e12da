"""Closed stream bars against the archive's bars of the same minutes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions import sqltext as sq
from barlake.functions.values import decimal_or_null, integer_or_null, is_integer_text, to_micros
from barlake.operators.dedup import keep_first
from barlake.operators.normalize import with_path_columns
from barlake.streaming.messages import STREAM_CLOSED_BARS_SQL, closed_bars

KEY = ("symbol", "interval", "ts_event")
FIELDS = ("open", "high", "low", "close", "volume")


def stream_archive_bar_diff(messages: DataFrame, minute_lines: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Bars that only one side has, and bars whose prices or volume differ by more
    than ``tolerance`` of the archive's value. Messages carry no market, so
    markets are not told apart."""
    stream = closed_bars(messages).withColumn("ts_event", to_micros("open_time"))
    stream = keep_first(stream, KEY, [F.col("msg_id").asc()])
    lines = with_path_columns(minute_lines.where(is_integer_text("open_time")))
    archive = keep_first(lines.withColumn("ts_event", to_micros(integer_or_null("open_time"))), KEY,
                         [F.col("file_key").asc(), F.col("line_no").asc()])
    s = stream.select(*KEY, *[F.col(c).alias(f"stream_{c}") for c in FIELDS], F.lit(True).alias("_s"))
    a = archive.select(*[F.col(c).alias(f"_{c}") for c in KEY], *[decimal_or_null(c).alias(f"archive_{c}") for c in FIELDS],
                       F.lit(True).alias("_a"))
    both = s.join(a, F.col("symbol").eqNullSafe(F.col("_symbol")) & F.col("interval").eqNullSafe(F.col("_interval"))
                  & F.col("ts_event").eqNullSafe(F.col("_ts_event")), "full_outer")

    def differs(field: str):
        mine, theirs = F.col(f"stream_{field}"), F.col(f"archive_{field}")
        far = F.abs(mine - theirs) > tolerance * F.abs(theirs)
        return F.when(F.coalesce(far, mine.isNull() != theirs.isNull()), F.lit(field))

    status = F.when(F.col("_a").isNull(), "stream_only").when(F.col("_s").isNull(), "archive_only").otherwise("differs")
    out = both.withColumn("status", status).withColumn(
        "fields", F.when(F.col("status") == "differs", F.concat_ws(",", *map(differs, FIELDS))).otherwise(""))
    own = [F.when(F.col("_s"), F.col(c)).otherwise(F.col(f"_{c}")).alias(c) for c in KEY]
    return out.where("status <> 'differs' or fields <> ''").select(
        *own, "status", "fields", "stream_close", "archive_close", "stream_volume", "archive_volume")


# ---- reference SQL (DuckDB) -------------------------------------------------------

_DIFFERS = ", ".join(f"CASE WHEN coalesce(abs(s.{c} - a.{c}) > 0.001 * abs(a.{c}), (s.{c} IS NULL) <> (a.{c} IS NULL)) "
                     f"THEN '{c}' END" for c in FIELDS)

STREAM_ARCHIVE_BAR_DIFF_SQL = f"""
WITH s AS (SELECT *, {sq.micros('open_time')} AS ts_event FROM ({STREAM_CLOSED_BARS_SQL})),
l AS (SELECT {sq.path_symbol('file_key')} AS symbol, {sq.path_interval('file_key')} AS interval,
        {sq.micros(sq.integer('open_time'))} AS ts_event, file_key, line_no,
        {', '.join(f"{sq.decimal(c)} AS {c}" for c in FIELDS)} FROM minute_lines),
a AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol, interval, ts_event ORDER BY file_key, line_no) AS rn
                     FROM l WHERE ts_event IS NOT NULL) WHERE rn = 1)
SELECT coalesce(s.symbol, a.symbol) AS symbol, coalesce(s.interval, a.interval) AS interval,
  coalesce(s.ts_event, a.ts_event) AS ts_event,
  CASE WHEN a.rn IS NULL THEN 'stream_only' WHEN s.symbol IS NULL THEN 'archive_only' ELSE 'differs' END AS status,
  CASE WHEN a.rn IS NULL OR s.symbol IS NULL THEN '' ELSE concat_ws(',', {_DIFFERS}) END AS fields,
  s.close AS stream_close, a.close AS archive_close, s.volume AS stream_volume, a.volume AS archive_volume
FROM s FULL JOIN a ON s.symbol = a.symbol AND s.interval = a.interval AND s.ts_event = a.ts_event
WHERE status <> 'differs' OR fields <> ''
"""
