"""Data-quality checks on the stored bar table and file health of the mirror.

Series are keyed by (trade_type, symbol, interval), so two intervals or markets
of one symbol never look like duplicates of each other. Per-series statistics
are small and joined back by key; Spark's adaptive planner broadcasts them when
their measured size allows and falls back to a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions import sqltext as sq
from barlake.functions.archive import with_path_parts
from barlake.operators import integrity
from barlake.functions.values import usable
from barlake.operators.integrity import checksum_verify

SERIES = ("trade_type", "symbol", "interval")
PRICE_COLUMNS = ("open", "high", "low", "close")
DEFAULT_OUTLIER_STD = 3.0
DEFAULT_AS_OF_DAY = "2025-05-01"
DEFAULT_MAX_STALE_DAYS = 3


def _null_or_zero(c: str):
    return F.col(c).isNull() | (F.col(c) == 0)


def null_price_cells():
    """NULL-or-zero cells among open, high, low and close of one row (0 to 4)."""
    total = None
    for c in PRICE_COLUMNS:
        term = F.when(_null_or_zero(c), F.lit(1)).otherwise(F.lit(0))
        total = term if total is None else total + term
    return total


def null_price_counts(kline_store: DataFrame) -> DataFrame:
    """Rows and NULL-or-zero price cells per series; NaN does not count."""
    return kline_store.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum(null_price_cells()).cast("bigint").alias("null_prices"),
    )


def zero_volume_counts(kline_store: DataFrame) -> DataFrame:
    """Rows whose volume is NULL or zero, per series."""
    return kline_store.groupBy(*SERIES).agg(F.count_if(_null_or_zero("volume")).alias("zero_volumes"))


def duplicate_timestamps(kline_store: DataFrame) -> DataFrame:
    """Distinct ts_event values seen in two or more rows, per series."""
    per_time = kline_store.groupBy(*SERIES, "ts_event").agg(F.count(F.lit(1)).alias("n"))
    return per_time.groupBy(*SERIES).agg(F.count_if(F.col("n") > 1).alias("duplicate_timestamps"))


def close_stats(kline_store: DataFrame) -> DataFrame:
    """Mean and sample stddev of close per series, NULL and NaN excluded."""
    c = F.when(usable("close"), F.col("close"))
    return kline_store.groupBy(*SERIES).agg(F.avg(c).alias("_mean"), F.stddev_samp(c).alias("_std"))


def price_outliers(kline_store: DataFrame, outlier_std: float = DEFAULT_OUTLIER_STD) -> DataFrame:
    """Bars whose close lies more than ``outlier_std`` sample stddevs from the
    series mean, with their z-score. None for a series whose stddev is 0 or NULL."""
    stats = close_stats(kline_store).where(F.col("_std").isNotNull() & (F.col("_std") != 0))
    rows = kline_store.where(usable("close")).select(*SERIES, "ts_event", "source", "close")
    j = rows.join(stats, list(SERIES), "inner")
    z = (F.col("close") - F.col("_mean")) / F.col("_std")
    return j.where(F.abs(z) > F.lit(outlier_std)).select(*SERIES, "ts_event", "source", "close", z.alias("z"))


def anomaly_report(kline_store: DataFrame, outlier_std: float = DEFAULT_OUTLIER_STD) -> DataFrame:
    """One data-quality row per series.

    Three scans of the bar table: one aggregate per series (rows, NULL-price
    cells, zero volumes, day span, close mean and stddev); one per
    (series, time) keeping the row count and the (few) days of that time, from
    which one more aggregate gives duplicate times and covered days; and the
    outlier pass against the per-series statistics. All meet on the series key.
    """
    close = F.when(usable("close"), F.col("close"))
    base = kline_store.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum(null_price_cells()).cast("bigint").alias("null_prices"),
        F.count_if(_null_or_zero("volume")).alias("zero_volumes"),
        F.min("ts_date").alias("_first"),
        F.max("ts_date").alias("_last"),
        F.avg(close).alias("_mean"),
        F.stddev_samp(close).alias("_std"),
    )
    per_time = kline_store.groupBy(*SERIES, "ts_event").agg(
        F.count(F.lit(1)).alias("n"), F.collect_set("ts_date").alias("_dates"))
    by_day = per_time.select(*SERIES, "n", "_dates", F.explode("_dates").alias("_d"))
    time_days = by_day.groupBy(*SERIES).agg(
        F.count_distinct("_d").alias("_days"),
        F.count_if((F.col("n") > 1) & (F.col("_d") == F.array_min("_dates"))).alias("duplicate_timestamps"))
    stats = base.select(*SERIES, "_mean", "_std").where(F.col("_std").isNotNull() & (F.col("_std") != 0))
    rows = kline_store.where(usable("close")).select(*SERIES, "close")
    z = (F.col("close") - F.col("_mean")) / F.col("_std")
    outliers = rows.join(stats, list(SERIES), "inner").where(F.abs(z) > F.lit(outlier_std)).groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("price_outliers"))
    j = base.join(time_days, list(SERIES), "left").join(outliers, list(SERIES), "left")
    missing = (F.datediff("_last", "_first") + F.lit(1) - F.col("_days")).cast("bigint")
    out = j.select(
        *SERIES, "row_count", missing.alias("missing_days"), "null_prices", "zero_volumes",
        F.coalesce("duplicate_timestamps", F.lit(0)).cast("bigint").alias("duplicate_timestamps"),
        F.coalesce("price_outliers", F.lit(0)).cast("bigint").alias("price_outliers"),
    )
    counts = ("missing_days", "null_prices", "zero_volumes", "duplicate_timestamps", "price_outliers")
    clean = None
    for c in counts:
        term = F.col(c) == 0
        clean = term if clean is None else clean & term
    return out.withColumn("is_clean", clean)


def archive_health_check(local_files: DataFrame, as_of_day: str = DEFAULT_AS_OF_DAY,
                         max_stale_days: int = DEFAULT_MAX_STALE_DAYS) -> DataFrame:
    """File health per series of the local mirror's daily folders.

    Counts zips and their bytes, distinct days in zip names and the days
    missing between the first and last, the latest day and its age, sidecars
    present and missing. Completeness is rounded half up to one decimal with
    integer arithmetic; healthy means nothing missing and not stale.
    """
    files = with_path_parts(local_files.select("path", "size"), "path")
    files = files.where(F.col("freq") == "daily")
    is_zip = F.col("path").endswith(".zip")
    zips_with_sidecar = local_files.where(F.col("path").endswith(".zip.CHECKSUM")).select(
        F.expr("substring(path, 1, length(path) - 9)").alias("_sidecar_of"))
    files = files.join(zips_with_sidecar, files["path"] == zips_with_sidecar["_sidecar_of"], "left")
    zip_day = F.when(is_zip, F.col("day"))
    g = files.groupBy("trade_type", "data_type", "symbol", "interval").agg(
        F.count_if(is_zip).alias("zip_count"),
        F.coalesce(F.sum(F.when(is_zip, F.col("size"))), F.lit(0)).cast("bigint").alias("zip_bytes"),
        F.coalesce(F.sum(F.when(F.col("path").endswith(".csv"), F.col("size"))), F.lit(0)).cast("bigint")
        .alias("csv_bytes"),
        F.count_distinct(zip_day).alias("days"),
        F.min(zip_day).alias("_first"),
        F.max(zip_day).alias("latest_date"),
        F.count_if(is_zip & F.col("_sidecar_of").isNotNull()).alias("checksums_present"),
        F.count_if(is_zip & F.col("_sidecar_of").isNull()).alias("checksums_missing"),
    )
    missing = F.coalesce(F.datediff("latest_date", "_first") + F.lit(1) - F.col("days"), F.lit(0)).cast("bigint")
    age = F.datediff(F.to_date(F.lit(as_of_day)), F.col("latest_date")).cast("bigint")
    g = g.withColumns({"missing_days": missing, "age_days": age})
    g = g.withColumn("is_stale", F.coalesce(F.col("age_days") > F.lit(max_stale_days), F.lit(False)))
    total = F.col("days") + F.col("missing_days")
    completeness = F.when(F.col("days") == 0, F.lit(100.0)).otherwise(
        F.expr("((2000 * days + (days + missing_days)) div (2 * (days + missing_days)))") / F.lit(10.0))
    g = g.withColumns({
        "has_data": F.col("zip_count") > 0,
        "completeness": F.when(total == 0, F.lit(100.0)).otherwise(completeness),
        "healthy": (F.col("missing_days") == 0) & ~F.col("is_stale"),
    })
    return g.select(
        "trade_type", "data_type", "symbol", "interval", "zip_count", "zip_bytes", "csv_bytes", "days",
        "missing_days", "latest_date", "age_days", "is_stale", "checksums_present", "checksums_missing",
        "has_data", "completeness", "healthy",
    )


def health_summary(health: DataFrame, checks: DataFrame) -> DataFrame:
    """One row: series, healthy series, missing days and corrupted zips.
    Both inputs feed a single aggregate over their tagged union."""
    rows = health.select(
        F.lit(1).alias("_series"), F.col("healthy"), F.col("missing_days"), F.lit(None).cast("boolean").alias("_passed"),
    ).unionByName(checks.select(
        F.lit(0).alias("_series"), F.lit(None).cast("boolean").alias("healthy"),
        F.lit(None).cast("bigint").alias("missing_days"), F.col("passed").alias("_passed"),
    ))
    return rows.agg(
        F.sum("_series").cast("bigint").alias("total_symbols"),
        F.count_if(F.col("healthy")).alias("healthy_symbols"),
        F.coalesce(F.sum("missing_days"), F.lit(0)).cast("bigint").alias("total_missing_days"),
        F.count_if(F.col("_passed") == F.lit(False)).alias("corrupted_files"),
    )


def mirror_health_summary(local_files: DataFrame, as_of_day: str = DEFAULT_AS_OF_DAY,
                          max_stale_days: int = DEFAULT_MAX_STALE_DAYS) -> DataFrame:
    return health_summary(archive_health_check(local_files, as_of_day, max_stale_days), checksum_verify(local_files))


def health_exit_status(health: DataFrame) -> int:
    """Process exit status for a health run: 2 when any series is unhealthy."""
    unhealthy = health.where(~F.col("healthy")).limit(1).count()
    return 2 if unhealthy else 0


# Reference SQL (DuckDB) for the stored-bar checks.
NULL_PRICE_COUNTS_SQL = """
SELECT trade_type, symbol, interval, count(*) AS row_count,
  sum((CASE WHEN open IS NULL OR open = 0 THEN 1 ELSE 0 END) + (CASE WHEN high IS NULL OR high = 0 THEN 1 ELSE 0 END)
    + (CASE WHEN low IS NULL OR low = 0 THEN 1 ELSE 0 END) + (CASE WHEN close IS NULL OR close = 0 THEN 1 ELSE 0 END))
    AS null_prices
FROM kline_store GROUP BY ALL
"""

ZERO_VOLUME_COUNTS_SQL = """
SELECT trade_type, symbol, interval, count(*) FILTER (WHERE volume IS NULL OR volume = 0) AS zero_volumes
FROM kline_store GROUP BY ALL
"""

DUPLICATE_TIMESTAMPS_SQL = """
SELECT trade_type, symbol, interval, count(*) FILTER (WHERE n > 1) AS duplicate_timestamps
FROM (SELECT trade_type, symbol, interval, ts_event, count(*) AS n FROM kline_store GROUP BY ALL) GROUP BY ALL
"""

PRICE_OUTLIERS_SQL = """
WITH s AS (
  SELECT trade_type, symbol, interval, avg(close) AS m, stddev_samp(close) AS sd
  FROM kline_store WHERE close IS NOT NULL AND NOT isnan(close) GROUP BY ALL)
SELECT k.trade_type, k.symbol, k.interval, k.ts_event, k.source, k.close, (k.close - s.m) / s.sd AS z
FROM kline_store k JOIN s USING (trade_type, symbol, interval)
WHERE k.close IS NOT NULL AND NOT isnan(k.close) AND s.sd IS NOT NULL AND s.sd <> 0
  AND abs(k.close - s.m) / s.sd > 3.0
"""

ANOMALY_REPORT_SQL = """
WITH base AS (
  SELECT trade_type, symbol, interval, count(*) AS row_count,
    sum((CASE WHEN open IS NULL OR open = 0 THEN 1 ELSE 0 END) + (CASE WHEN high IS NULL OR high = 0 THEN 1 ELSE 0 END)
      + (CASE WHEN low IS NULL OR low = 0 THEN 1 ELSE 0 END) + (CASE WHEN close IS NULL OR close = 0 THEN 1 ELSE 0 END))
      AS null_prices,
    count(*) FILTER (WHERE volume IS NULL OR volume = 0) AS zero_volumes,
    date_diff('day', min(ts_date), max(ts_date)) + 1 - count(DISTINCT ts_date) AS missing_days
  FROM kline_store GROUP BY ALL),
dup AS (
  SELECT trade_type, symbol, interval, count(*) FILTER (WHERE n > 1) AS duplicate_timestamps
  FROM (SELECT trade_type, symbol, interval, ts_event, count(*) AS n FROM kline_store GROUP BY ALL) GROUP BY ALL),
s AS (
  SELECT trade_type, symbol, interval, avg(close) AS m, stddev_samp(close) AS sd
  FROM kline_store WHERE close IS NOT NULL AND NOT isnan(close) GROUP BY ALL),
o AS (
  SELECT k.trade_type, k.symbol, k.interval, count(*) AS price_outliers
  FROM kline_store k JOIN s USING (trade_type, symbol, interval)
  WHERE k.close IS NOT NULL AND NOT isnan(k.close) AND s.sd IS NOT NULL AND s.sd <> 0
    AND abs(k.close - s.m) / s.sd > 3.0 GROUP BY ALL)
SELECT b.trade_type, b.symbol, b.interval, b.row_count, b.missing_days, b.null_prices, b.zero_volumes,
  d.duplicate_timestamps, coalesce(o.price_outliers, 0) AS price_outliers,
  (b.missing_days = 0 AND b.null_prices = 0 AND b.zero_volumes = 0 AND d.duplicate_timestamps = 0
   AND coalesce(o.price_outliers, 0) = 0) AS is_clean
FROM base b JOIN dup d USING (trade_type, symbol, interval) LEFT JOIN o USING (trade_type, symbol, interval)
"""

_FILE_SERIES_CTE = f"""
f AS (
  SELECT path, size, {sq.path_market('path')} AS trade_type, {sq.path_data_type('path')} AS data_type,
    {sq.path_symbol('path')} AS symbol, {sq.path_interval('path')} AS interval,
    CASE WHEN ends_with(path, '.zip') THEN {sq.path_day('path')} END AS day, ends_with(path, '.zip') AS is_zip,
    ends_with(path, '.zip') AND (path || '.CHECKSUM') IN (SELECT path FROM local_files) AS has_sidecar
  FROM local_files WHERE {sq.path_freq('path')} = 'daily'),
g AS (
  SELECT trade_type, data_type, symbol, interval, count(*) FILTER (WHERE is_zip) AS zip_count,
    coalesce(sum(size) FILTER (WHERE is_zip), 0) AS zip_bytes,
    coalesce(sum(size) FILTER (WHERE ends_with(path, '.csv')), 0) AS csv_bytes,
    count(DISTINCT day) AS days, coalesce(date_diff('day', min(day), max(day)) + 1 - count(DISTINCT day), 0)
      AS missing_days, max(day) AS latest_date, date_diff('day', max(day), DATE '2025-05-01') AS age_days,
    count(*) FILTER (WHERE is_zip AND has_sidecar) AS checksums_present,
    count(*) FILTER (WHERE is_zip AND NOT has_sidecar) AS checksums_missing
  FROM f GROUP BY ALL)
"""

ARCHIVE_HEALTH_CHECK_SQL = "WITH " + _FILE_SERIES_CTE + """
SELECT trade_type, data_type, symbol, interval, zip_count, zip_bytes, csv_bytes, days, missing_days, latest_date,
  age_days, coalesce(age_days > 3, false) AS is_stale, checksums_present, checksums_missing, zip_count > 0 AS has_data,
  CASE WHEN days = 0 THEN 100.0 ELSE ((2000 * days + (days + missing_days)) // (2 * (days + missing_days))) / 10.0 END
    AS completeness,
  missing_days = 0 AND NOT coalesce(age_days > 3, false) AS healthy
FROM g
"""

HEALTH_SUMMARY_SQL = f"""
WITH h AS ({ARCHIVE_HEALTH_CHECK_SQL}), c AS ({integrity.CHECKSUM_VERIFY_SQL})
SELECT (SELECT count(*) FROM h) AS total_symbols, (SELECT count(*) FROM h WHERE healthy) AS healthy_symbols,
  (SELECT coalesce(sum(missing_days), 0) FROM h) AS total_missing_days,
  (SELECT count(*) FROM c WHERE NOT passed) AS corrupted_files
"""
