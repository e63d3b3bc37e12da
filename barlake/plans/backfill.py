"""The historical backfill as one Spark job over every symbol.

Dimensions, verification, gap detection and filling, normalization, the
idempotent load and the health check run for all series together; the loop
over symbols becomes a grouping key. A problem in one symbol is reported in
its row and does not stop the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.functions.archive import path_parts
from barlake.operators import gaps, health, integrity
from barlake.operators.dedup import silver_union
from barlake.plans import dims, fill, verify
from barlake.plans.sink import KLINES, LakePaths, klines_incoming, load, load_into_table, path_exists

SERIES = ("trade_type", "symbol", "interval")


def historical_backfill(spark: SparkSession, local_files: DataFrame, kline_lines: DataFrame, rest_pages: DataFrame,
                        exchange_info: DataFrame, lake: LakePaths, stored_bars: DataFrame | None = None,
                        as_of_ms: int = gaps.DEFAULT_AS_OF_MS, lookback_days: int = gaps.DEFAULT_LOOKBACK_DAYS
                        ) -> DataFrame:
    """Backfill every bar series and report each one's outcome.

    Lines of files that fail their checksum are left out. Bars that several
    sources have are loaded once, by source precedence. ``stored_bars`` seeds the
    lake's bar table when it does not exist yet.
    """
    dims.refresh_dimensions(spark, exchange_info, lake.table("symbols"), lake.table("venues"))

    verified = verify.verify_run(spark, local_files, lake.table("verified"), lake.table("quarantine_files"),
                                 as_of_ms // 1000, integrity.newest_markers(local_files))
    bad = verified.where(F.col("status") == "failed").select(F.col("path").alias("file_key"))
    verified = verified.where(F.col("path").contains("/klines/")).withColumns(
        {k: path_parts("path")[k] for k in SERIES})
    verify_counts = verified.groupBy(*SERIES).agg(
        F.count_if(F.col("status").isin("passed", "failed", "skipped")).alias("files_checked"),
        F.count_if(F.col("status") == "failed").alias("files_failed"),
        F.count_if(F.col("status").isin("orphan_zip", "orphan_checksum")).alias("files_orphaned"),
    )

    days = fill.fill_missing_days(spark, local_files, rest_pages, lake.table("files"), lake.table("lineage"), as_of_ms,
                                  lookback_days)
    filled = days.where("data_type = 'klines'").groupBy(*SERIES, "start_ms").agg(F.sum("rows_filled").alias("rows_filled"))
    gap_counts = filled.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("gaps_found"),
        F.count_if(F.col("rows_filled") > 0).alias("gaps_filled"),
        F.sum("rows_filled").cast("bigint").alias("rows_filled"),
    )

    if stored_bars is not None and not path_exists(spark, lake.table("klines")):
        load_into_table(spark, stored_bars, lake.table("klines"), KLINES)
    good = kline_lines.join(bad, "file_key", "left_anti")
    incoming = silver_union(klines_incoming(good, rest_pages, as_of_ms * 1000))
    table = load(spark, incoming, lake, "klines", None, as_of_ms * 1000)
    sunk = incoming.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("rows_sunk"))

    quality = health.anomaly_report(table).select(*SERIES, "is_clean", F.col("row_count").alias("stored_rows"))

    report = (verify_counts.join(gap_counts, list(SERIES), "full_outer")
              .join(sunk, list(SERIES), "full_outer")
              .join(quality, list(SERIES), "full_outer"))
    zero = {c: F.coalesce(c, F.lit(0)).cast("bigint") for c in (
        "files_checked", "files_failed", "files_orphaned", "gaps_found", "gaps_filled", "rows_filled", "rows_sunk",
        "stored_rows")}
    report = report.withColumns(zero)
    error = F.when(F.col("files_failed") > 0, F.concat(F.lit("checksum mismatch in "),
                                                       F.col("files_failed").cast("string"), F.lit(" file(s)")))
    return report.withColumns({
        "healthy": (F.col("files_failed") == 0) & F.coalesce(F.col("is_clean"), F.lit(True)),
        "error": error,
    })
