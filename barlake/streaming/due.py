"""Streams whose results fall due at a time: quarter-hour bars and missing-bar alerts.

The clock of a stream is the latest time at which any message was received. Each
batch keeps the messages that count (one per bar, in merged slots), moves the clock,
and appends the results that are due by then to a log. What is in the log is never
changed or written again: a batch that is repeated after a stop replaces only its own
part. A batch reads kept rows from its own earliest bar on, not the whole table.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.functions import sqltext as sq
from barlake.functions.archive import interval_micros
from barlake.plans.sink import path_exists
from barlake.streaming.ingest import UpsertSpec, _winners, add_batch
from barlake.streaming.messages import KLINE_STREAM_DECODE_SQL, kline_stream_decode

QUARTER_MS = 900_000
WAIT_SECONDS = 120
GRACE_SECONDS = 60


@dataclass(frozen=True)
class DueJob:
    """``read`` gives the messages that count, ``spec`` the one per bar, ``results`` the
    rows (by ``key``, with ``due_at``) that follow from them. A result may depend on
    bars up to ``reach_ms`` before its own."""

    read: Callable[[DataFrame], DataFrame]
    spec: UpsertSpec
    results: Callable[[DataFrame], DataFrame]
    key: tuple[str, ...]
    reach_ms: int


def _time(ms: str | Column) -> Column:
    return F.timestamp_millis(ms)


# ---- quarter-hour bars -------------------------------------------------------------

def _minutes(messages: DataFrame) -> DataFrame:
    final = kline_stream_decode(messages, ("received_at",)).where("is_final AND interval = '1m' AND open_time IS NOT NULL")
    return final.select("msg_id", "received_at", "symbol", "open_time", "open", "high", "low", "close", "volume", "trade_count")


def _due_of_quarter(open_time: str) -> Column:
    start = F.col(open_time) - F.pmod(open_time, F.lit(QUARTER_MS))
    return _time(start + QUARTER_MS + WAIT_SECONDS * 1000)


def quarter_bars(minutes: DataFrame) -> DataFrame:
    """One bar per quarter-hour from the minutes that came in time."""
    rows = minutes.withColumns({"due_at": _due_of_quarter("open_time"),
                                "ts_event": (F.col("open_time") - F.pmod("open_time", F.lit(QUARTER_MS))) * 1000})
    in_time = F.col("received_at") <= F.col("due_at")

    def of(value: str) -> Column:
        return F.when(in_time, F.col(value))

    return rows.groupBy("symbol", "ts_event", "due_at").agg(
        F.min_by("open", of("open_time")).alias("open"), F.max(of("high")).alias("high"), F.min(of("low")).alias("low"),
        F.max_by("close", of("open_time")).alias("close"), F.sum(of("volume")).alias("volume"),
        F.sum(of("trade_count")).alias("trade_count"), F.count_if(in_time).alias("minutes"), F.count_if(~in_time).alias("late_minutes"))


def late_minutes(minutes: DataFrame) -> DataFrame:
    """The minutes that came after their bar had been closed."""
    return minutes.where(F.col("received_at") > _due_of_quarter("open_time"))


QUARTERS = DueJob(_minutes, UpsertSpec(("symbol", "open_time"), lambda: [F.col("received_at"), F.col("msg_id")]),
                  quarter_bars, ("symbol", "ts_event"), QUARTER_MS)


# ---- missing bars -----------------------------------------------------------------

def _arrivals(messages: DataFrame) -> DataFrame:
    rows = kline_stream_decode(messages, ("received_at",)).withColumn("step_ms", interval_micros("interval") / 1000)
    return rows.where("step_ms IS NOT NULL AND open_time IS NOT NULL").select(
        "msg_id", "received_at", "symbol", "interval", "open_time", F.col("step_ms").cast("bigint").alias("step_ms"),
        F.when(F.col("is_final"), F.col("received_at")).alias("arrived_at"))


def missing_bar_alerts(arrivals: DataFrame) -> DataFrame:
    """Bars that had not arrived a minute after their end. A bar is expected once it or
    the one before it has shown up, so a silent series gives one alert."""
    following = arrivals.withColumns({"open_time": F.col("open_time") + F.col("step_ms"), "arrived_at": F.lit(None).cast("timestamp")})
    bars = arrivals.unionByName(following).groupBy("symbol", "interval", "open_time", "step_ms").agg(F.min("arrived_at").alias("closed_at"))
    bars = bars.withColumn("due_at", _time(F.col("open_time") + F.col("step_ms") + GRACE_SECONDS * 1000))
    return bars.where("closed_at IS NULL OR closed_at > due_at").select("symbol", "interval", "open_time", "due_at", "closed_at")


WEEK_MS = 7 * 86_400_000
ALERTS = DueJob(_arrivals, UpsertSpec(("symbol", "interval", "open_time"), lambda: [F.col("arrived_at").asc_nulls_last(), F.col("msg_id")]),
                missing_bar_alerts, ("symbol", "interval", "open_time"), WEEK_MS)


# ---- running them -----------------------------------------------------------------

def kept_rows(spark: SparkSession, job: DueJob, folder: str, messages: DataFrame, since_ms: int | None = None) -> DataFrame:
    """The message that counts for each bar, from all batches so far."""
    schema = job.read(messages).withColumn("ingested_at", F.lit(0)).schema
    rows = spark.read.schema(schema).parquet(folder + "/kept").select(*schema.names)
    return _winners(rows if since_ms is None else rows.where(F.col("open_time") >= since_ms), job.spec)


def emitted(spark: SparkSession, job: DueJob, folder: str, messages: DataFrame) -> DataFrame:
    """The log of results, each written once, with the ``batch`` that wrote it."""
    schema = job.results(job.read(messages)).schema.add("batch", "long")
    return spark.read.schema(schema).parquet(folder + "/log") if path_exists(spark, folder + "/log") else spark.createDataFrame([], schema)


def run_due_stream(messages: DataFrame, job: DueJob, folder: str, available_now: bool = True):
    """Start the stream; its tables and checkpoint are under ``folder``."""
    spark, layout = messages.sparkSession, messages.sparkSession.createDataFrame([], messages.schema)

    def handle(batch: DataFrame, number: int) -> None:
        rows = job.read(batch).withColumn("ingested_at", F.lit(0))
        add_batch(rows, folder + "/kept", number, job.spec)
        before = None
        if number:
            before = spark.read.parquet(f"{folder}/clock/slot={(number - 1) % 2}").first().clock
        latest, first = batch.agg(F.max("received_at")).first()[0], rows.agg(F.min("open_time")).first()[0]
        clock = max(t for t in (before, latest) if t) if before or latest else None
        spark.createDataFrame([(clock,)], "clock timestamp").write.mode("overwrite").parquet(f"{folder}/clock/slot={number % 2}")
        if clock is None:
            return
        # Bars that fall due now opened at most reach_ms before the clock's last stand.
        last = first if before is None else int(before.timestamp() * 1000) - QUARTER_MS
        since = None if last is None and first is None else min(t for t in (first, last) if t is not None) - 2 * job.reach_ms
        due = job.results(kept_rows(spark, job, folder, layout, since)).where(F.col("due_at") <= F.lit(clock))
        known = emitted(spark, job, folder, layout).where(F.col("batch") != number)
        known = (known if since is None else known.where(F.col("due_at") >= _time(F.lit(since)))).select(*job.key)
        due.join(known, list(job.key), "left_anti").select(*due.columns).write.mode("overwrite").parquet(f"{folder}/log/batch={number}")

    writer = messages.writeStream.foreachBatch(handle).option("checkpointLocation", folder + "/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")).start()


def rolled_up(spark: SparkSession, folder: str, messages: DataFrame) -> DataFrame:
    """Every quarter-hour with any minute: the bar as it was emitted, or as it stands if
    it still waits, and the number of minutes that were late by now."""
    columns = ["open", "high", "low", "close", "volume", "trade_count", "minutes"]
    now = quarter_bars(kept_rows(spark, QUARTERS, folder, messages))
    log = emitted(spark, QUARTERS, folder, messages).select(*QUARTERS.key, F.struct(*columns).alias("bar"))
    found = now.select(*QUARTERS.key, F.struct(*columns).alias("open_bar"), "late_minutes").join(log, list(QUARTERS.key), "left")
    return found.select(*QUARTERS.key, F.coalesce("bar", "open_bar").alias("b"), "late_minutes").select(*QUARTERS.key, "b.*", "late_minutes")


def alerts(spark: SparkSession, folder: str, messages: DataFrame) -> DataFrame:
    """Every alert that was raised, with the time at which the bar came after all."""
    arrived = kept_rows(spark, ALERTS, folder, messages).select(*ALERTS.key, "arrived_at")
    log = emitted(spark, ALERTS, folder, messages).select(*ALERTS.key, "due_at")
    return log.join(arrived, list(ALERTS.key), "left").select(*ALERTS.key, "due_at", F.col("arrived_at").alias("closed_at"))


# ---- reference SQL (DuckDB) -------------------------------------------------------

_UPDATES = f"(SELECT d.*, w.received_at FROM ({KLINE_STREAM_DECODE_SQL}) d JOIN ws_messages w USING (msg_id) WHERE open_time IS NOT NULL)"

STREAM_BAR_ROLLUP_SQL = f"""
WITH m AS (SELECT *, open_time - open_time % {QUARTER_MS} AS q FROM {_UPDATES} WHERE is_final AND interval = '1m'
           QUALIFY row_number() OVER (PARTITION BY symbol, open_time ORDER BY received_at, msg_id) = 1),
t AS (SELECT *, received_at <= make_timestamp((q + {QUARTER_MS + WAIT_SECONDS * 1000}) * 1000) AS ok FROM m)
SELECT symbol, q * 1000 AS ts_event, arg_min_null(open, open_time) FILTER (WHERE ok) AS open, max(high) FILTER (WHERE ok) AS high,
  min(low) FILTER (WHERE ok) AS low, arg_max_null(close, open_time) FILTER (WHERE ok) AS close,
  sum(volume) FILTER (WHERE ok) AS volume, CAST(sum(trade_count) FILTER (WHERE ok) AS BIGINT) AS trade_count,
  count(*) FILTER (WHERE ok) AS minutes, count(*) FILTER (WHERE NOT ok) AS late_minutes
FROM t GROUP BY ALL
"""

STREAM_GAP_ALERTS_SQL = f"""
WITH u AS (SELECT *, {sq.interval_micros('interval')} // 1000 AS step FROM {_UPDATES}),
e AS (SELECT symbol, interval, open_time, step FROM u UNION SELECT symbol, interval, open_time + step, step FROM u),
a AS (SELECT symbol, interval, open_time, min(received_at) AS closed_at FROM u WHERE is_final GROUP BY ALL),
d AS (SELECT e.symbol, e.interval, e.open_time, make_timestamp((e.open_time + step + {GRACE_SECONDS * 1000}) * 1000) AS due_at, closed_at
      FROM e LEFT JOIN a USING (symbol, interval, open_time) WHERE step IS NOT NULL)
SELECT * FROM d WHERE (closed_at IS NULL OR closed_at > due_at) AND due_at <= (SELECT max(received_at) FROM ws_messages)
"""
