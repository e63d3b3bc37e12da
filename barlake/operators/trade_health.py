"""Data quality of trade and funding tables, per series."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions.values import usable
from barlake.operators.normalize import SINK_AGG_TRADES_SQL, SINK_FUNDING_SQL, SINK_RAW_TRADES_SQL

SERIES = ("data_type", "trade_type", "symbol")
PRICES = ("open", "high", "low", "close")


def _checked(table: DataFrame) -> DataFrame:
    """What the checks need of each row; a check skips columns that the table lacks."""
    def bad(columns: tuple[str, ...]) -> Column:
        return sum((F.when(F.col(c).isNull() | (F.col(c) == 0), 1).otherwise(0) for c in columns if c in table.columns), F.lit(0))

    close = F.when(usable("close"), F.col("close")) if "close" in table.columns else F.lit(None).cast("double")
    return table.select(*SERIES, "ts_event", "ts_date", bad(PRICES).alias("bad_prices"), bad(("volume",)).alias("bad_volumes"),
                        close.alias("close"))


def series_anomalies(*tables: DataFrame, outlier_std: float = 3.0) -> DataFrame:
    """One data-quality row per series of any typed tables.

    Times are counted first, then days, then series, so a liquid symbol is
    reduced in many tasks."""
    rows = reduce(DataFrame.unionByName, map(_checked, tables))
    sums = {"null_prices": "bad_prices", "zero_volumes": "bad_volumes"}
    times = rows.groupBy(*SERIES, "ts_date", "ts_event").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(of).alias(name) for name, of in sums.items()])
    days = times.groupBy(*SERIES, "ts_date").agg(
        F.sum("n").alias("n"), F.count_if(F.col("ts_event").isNotNull() & (F.col("n") > 1)).alias("repeated"),
        *[F.sum(name).alias(name) for name in sums])
    span = F.datediff(F.max("ts_date"), F.min("ts_date")) + 1 - F.count("ts_date")
    out = days.groupBy(*SERIES).agg(F.sum("n").alias("row_count"), F.coalesce(span, F.lit(0)).cast("bigint").alias("missing_days"),
                                    F.sum("repeated").alias("duplicate_timestamps"), *[F.sum(name).alias(name) for name in sums])
    outliers = F.lit(0).cast("bigint")
    if any("close" in table.columns for table in tables):
        spread = rows.groupBy(*SERIES).agg(F.avg("close").alias("mean"), F.stddev_samp("close").alias("std")).where("std > 0")
        far = rows.join(spread, list(SERIES)).where(F.abs(F.col("close") - F.col("mean")) > outlier_std * F.col("std"))
        out = out.join(far.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("far")), list(SERIES), "left")
        outliers = F.coalesce("far", outliers)
    out = out.withColumn("price_outliers", outliers)
    found = ("missing_days", "null_prices", "zero_volumes", "duplicate_timestamps", "price_outliers")
    clean = reduce(Column.__and__, [F.col(c) == 0 for c in found])
    return out.select(*SERIES, "row_count", *found, clean.alias("is_clean"))


# ---- reference SQL (DuckDB) -------------------------------------------------------

_ROWS = " UNION ALL ".join(f"SELECT data_type, trade_type, symbol, ts_event, ts_date FROM ({rows})" for rows in (
    SINK_AGG_TRADES_SQL, SINK_RAW_TRADES_SQL, SINK_FUNDING_SQL))

TRADE_FUNDING_ANOMALIES_SQL = f"""
WITH t AS ({_ROWS}),
r AS (SELECT data_type, trade_type, symbol, count(*) AS n FROM (
        SELECT data_type, trade_type, symbol, ts_event FROM t WHERE ts_event IS NOT NULL GROUP BY ALL HAVING count(*) > 1)
      GROUP BY ALL),
s AS (SELECT data_type, trade_type, symbol, count(*) AS row_count,
        coalesce(date_diff('day', min(ts_date), max(ts_date)) + 1 - count(DISTINCT ts_date), 0) AS missing_days
      FROM t GROUP BY ALL)
SELECT s.*, 0 AS null_prices, 0 AS zero_volumes, coalesce(r.n, 0) AS duplicate_timestamps, 0 AS price_outliers,
  missing_days = 0 AND r.n IS NULL AS is_clean
FROM s LEFT JOIN r USING (data_type, trade_type, symbol)
"""
