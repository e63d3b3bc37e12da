"""Analytic views over the stored bar table and ad hoc SQL over the lake.

Top-1-per-group views are written as aggregates over an ordered struct rather
than as windows, so each task pre-reduces its rows to one per group before the
shuffle; a hot series never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.functions.values import (
    MICROS_PER_HOUR,
    integer_or_null,
    is_integer_text,
    to_micros,
    usable,
    utc_day_of_micros,
)
from barlake.operators.bars import daily_ohlcv
from barlake.operators.dedup import source_rank
from barlake.operators.normalize import distinct_lines, with_path_columns

DEFAULT_AS_OF_US = 1_746_057_600_000_000
DEFAULT_AS_OF_DAY = "2025-05-01"
SERIES = ("trade_type", "symbol", "interval")


def latest_klines(kline_store: DataFrame) -> DataFrame:
    """Newest bar per series: greatest ts_event, then newest load, then source
    precedence, then smallest close (NULL and NaN last)."""
    close_ok = usable("close")
    best = F.max(F.struct(
        F.col("ts_event").alias("k1"),
        F.col("ingested_at").alias("k2"),
        (-source_rank("source")).alias("k3"),
        close_ok.alias("k4"),
        F.when(close_ok, -F.col("close")).alias("k5"),
        F.col("close").alias("close"),
        F.col("volume").alias("volume"),
    )).alias("b")
    g = kline_store.groupBy(*SERIES).agg(best)
    return g.select(*SERIES, F.col("b.k1").alias("ts_event"), F.col("b.close").alias("close"),
                    F.col("b.volume").alias("volume"), F.col("b.k2").alias("ingested_at"))


def stale_symbols(kline_store: DataFrame, as_of_day: str = DEFAULT_AS_OF_DAY, max_days: int = 3) -> DataFrame:
    """Symbols whose newest bar (any interval) is more than ``max_days`` old."""
    g = kline_store.groupBy("trade_type", "symbol").agg(F.max("ts_event").alias("latest_ts"))
    g = g.withColumn("latest_date", utc_day_of_micros("latest_ts"))
    g = g.withColumn("days_stale", F.datediff(F.to_date(F.lit(as_of_day)), F.col("latest_date")).cast("int"))
    return g.where(F.col("days_stale") > max_days)


def freshness_monitor(kline_store: DataFrame, as_of_us: int = DEFAULT_AS_OF_US, max_stale_hours: float = 24.0) -> DataFrame:
    """Hours since the newest bar per symbol, market and source, kept when over the limit."""
    g = kline_store.groupBy("trade_type", "symbol", "source").agg(F.max("ts_event").alias("latest_ts"))
    g = g.withColumn("hours_stale", (F.lit(as_of_us) - F.col("latest_ts")).cast("double") / F.lit(float(MICROS_PER_HOUR)))
    return g.where(F.col("hours_stale") > max_stale_hours)


def bronze_silver_counts(kline_lines: DataFrame, kline_store: DataFrame) -> DataFrame:
    """Bronze line counts against stored bar counts per series and day."""
    lines = with_path_columns(distinct_lines(kline_lines, ("open_time",)))
    lines = lines.where(is_integer_text("open_time"))
    bronze = lines.groupBy(*SERIES, utc_day_of_micros(to_micros(integer_or_null("open_time"))).alias("ts_date")).agg(
        F.count(F.lit(1)).alias("bronze_rows"))
    silver = kline_store.groupBy(*SERIES, "ts_date").agg(F.count(F.lit(1)).alias("silver_rows"))
    j = bronze.join(silver, [*SERIES, "ts_date"], "full_outer")
    return j.select(
        *SERIES, "ts_date",
        F.coalesce("bronze_rows", F.lit(0)).cast("bigint").alias("bronze_rows"),
        F.coalesce("silver_rows", F.lit(0)).cast("bigint").alias("silver_rows"),
    ).withColumn("diff", F.col("silver_rows") - F.col("bronze_rows"))


# Default ad hoc query: average close and bar count per market and symbol.
AVG_CLOSE_PER_MARKET_SQL = """
SELECT trade_type, symbol, avg(close) AS avg_close, count(*) AS bars
FROM klines
WHERE close IS NOT NULL AND NOT isnan(close)
GROUP BY trade_type, symbol
"""


def register_lake_views(spark: SparkSession, kline_store: DataFrame) -> None:
    """Register the bar table and its analytic views for SQL."""
    kline_store.createOrReplaceTempView("klines")
    daily_ohlcv(kline_store).createOrReplaceTempView("daily_ohlcv")
    latest_klines(kline_store).createOrReplaceTempView("latest_klines")
    stale_symbols(kline_store).createOrReplaceTempView("stale_symbols")


def lake_sql(spark: SparkSession, kline_store: DataFrame, sql: str = AVG_CLOSE_PER_MARKET_SQL) -> DataFrame:
    """Run SQL over the bar table ('klines') and the analytic views."""
    register_lake_views(spark, kline_store)
    return spark.sql(sql)


# Reference SQL (DuckDB) for the analytic views.
LATEST_KLINES_SQL = """
SELECT trade_type, symbol, interval, ts_event, close, volume, ingested_at FROM (
  SELECT *, row_number() OVER (PARTITION BY trade_type, symbol, interval ORDER BY ts_event DESC, ingested_at DESC,
    CASE source WHEN 'archive' THEN 0 WHEN 'api_filled' THEN 1 WHEN 'ws_stream' THEN 2 ELSE 3 END,
    CASE WHEN close IS NULL OR isnan(close) THEN 1 ELSE 0 END, close) AS rn
  FROM kline_store) WHERE rn = 1
"""

STALE_SYMBOLS_SQL = """
SELECT trade_type, symbol, latest_ts, latest_date, days_stale FROM (
  SELECT trade_type, symbol, max(ts_event) AS latest_ts,
    CAST(make_timestamp(max(ts_event)) AS DATE) AS latest_date,
    CAST(date_diff('day', CAST(make_timestamp(max(ts_event)) AS DATE), DATE '2025-05-01') AS INTEGER) AS days_stale
  FROM kline_store GROUP BY ALL) WHERE days_stale > 3
"""

FRESHNESS_MONITOR_SQL = """
SELECT * FROM (
  SELECT trade_type, symbol, source, max(ts_event) AS latest_ts,
    (1746057600000000 - max(ts_event)) / 3600000000.0 AS hours_stale
  FROM kline_store GROUP BY ALL) WHERE hours_stale > 24
"""

BRONZE_SILVER_COUNTS_SQL = """
WITH lines AS (SELECT DISTINCT file_key, line_no, open_time FROM kline_lines),
b AS (
  SELECT regexp_replace(regexp_extract(file_key, '^data/(spot|futures/um|futures/cm)/', 1), '^futures/', '') AS trade_type,
    regexp_extract(file_key, '^data/[a-z/]+?/(daily|monthly)/[^/]+/([^/]+)/', 2) AS symbol,
    regexp_extract(file_key, '^data/[a-z/]+?/(daily|monthly)/[^/]+/[^/]+/([^/]+)/[^/]+$', 2) AS interval,
    CAST(to_timestamp((CASE WHEN t < 1000000000000000 THEN t * 1000 ELSE t END) / 1000000.0) AS DATE) AS ts_date
  FROM (SELECT file_key, CAST(regexp_replace(open_time, '^\\s+|\\s+$', '', 'g') AS BIGINT) AS t FROM lines
        WHERE regexp_matches(regexp_replace(open_time, '^\\s+|\\s+$', '', 'g'), '^[+-]?[0-9]+$'))),
bc AS (SELECT trade_type, symbol, interval, ts_date, count(*) AS bronze_rows FROM b GROUP BY ALL),
sc AS (SELECT trade_type, symbol, interval, ts_date, count(*) AS silver_rows FROM kline_store GROUP BY ALL)
SELECT trade_type, symbol, interval, ts_date, coalesce(bronze_rows, 0) AS bronze_rows,
  coalesce(silver_rows, 0) AS silver_rows, coalesce(silver_rows, 0) - coalesce(bronze_rows, 0) AS diff
FROM bc FULL OUTER JOIN sc USING (trade_type, symbol, interval, ts_date)
"""

# Reference SQL (DuckDB) of the default ad hoc query, over the bar table itself.
LAKE_SQL_SQL = AVG_CLOSE_PER_MARKET_SQL.replace("FROM klines", "FROM kline_store")
