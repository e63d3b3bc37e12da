"""Funding-rate summaries over the normalized funding rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.operators.dedup import keep_first, source_rank

SERIES = ("trade_type", "symbol")


def funding_daily_summary(funding: DataFrame) -> DataFrame:
    """Per (trade_type, symbol, UTC day): funding events, mean, min and max
    rate, one event per (series, event time) with archive rows first."""
    one = keep_first(funding.where(F.col("ts_event").isNotNull()), (*SERIES, "ts_event"),
                     [source_rank("source").asc(), F.col("funding_rate").asc_nulls_last()])
    return one.groupBy(*SERIES, "ts_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.count("funding_rate").alias("rated_events"),
        F.avg("funding_rate").alias("mean_rate"),
        F.min("funding_rate").alias("min_rate"),
        F.max("funding_rate").alias("max_rate"),
    )


# Reference SQL (DuckDB); expects the normalized funding rows as ``{funding}``.
FUNDING_DAILY_SUMMARY_SQL = """
SELECT trade_type, symbol, ts_date, count(*) AS events, count(funding_rate) AS rated_events,
  avg(funding_rate) AS mean_rate, min(funding_rate) AS min_rate, max(funding_rate) AS max_rate
FROM (SELECT *, row_number() OVER (PARTITION BY trade_type, symbol, ts_event
        ORDER BY CASE source WHEN 'archive' THEN 0 WHEN 'api_filled' THEN 1 WHEN 'ws_stream' THEN 2 ELSE 3 END,
                 funding_rate NULLS LAST) AS rn
      FROM ({funding}) WHERE ts_event IS NOT NULL)
WHERE rn = 1 GROUP BY ALL
"""
