"""Keeping one row per row key when archive, filled and stream rows overlap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.values import col

# Source precedence: archive files are authoritative, then rows filled from the
# REST API, then live stream rows, then anything else.
SOURCE_ORDER = ("archive", "api_filled", "ws_stream")

BAR_KEY = ("trade_type", "symbol", "interval", "ts_event")
TRADE_KEY = ("trade_type", "symbol", "rtype", "trade_id")


def source_rank(source: str | Column = "source") -> Column:
    s = col(source)
    expr = F.when(s == SOURCE_ORDER[0], F.lit(0))
    for i, name in enumerate(SOURCE_ORDER[1:], start=1):
        expr = expr.when(s == name, F.lit(i))
    return expr.otherwise(F.lit(len(SOURCE_ORDER)))


def keep_first(df: DataFrame, key: tuple[str, ...] | list[str], order: list[Column]) -> DataFrame:
    """One row per key: the first by ``order``. A hash shuffle on the full key
    spreads even a hot symbol across tasks."""
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def bar_precedence() -> list[Column]:
    """Archive first, then newest load, newest receipt, smallest close
    (NULL and NaN last); remaining columns only make the choice deterministic."""
    return [
        source_rank("source").asc(),
        F.col("ingested_at").desc_nulls_last(),
        F.col("ts_recv").desc_nulls_last(),
        F.col("close").asc_nulls_last(),
        F.col("open").asc_nulls_last(),
        F.col("high").asc_nulls_last(),
        F.col("low").asc_nulls_last(),
        F.col("volume").asc_nulls_last(),
        F.col("trade_count").asc_nulls_last(),
    ]


def silver_union(bars: DataFrame) -> DataFrame:
    """One bar per (trade_type, symbol, interval, ts_event) by source precedence."""
    return keep_first(bars, BAR_KEY, bar_precedence())


def silver_trade_dedup(trades: DataFrame) -> DataFrame:
    """One trade per (trade_type, symbol, rtype, trade_id): archive before
    filled, then earliest event time, then smallest price (NULL last)."""
    kept = trades.where(F.col("trade_id").isNotNull())
    return keep_first(kept, TRADE_KEY, [
        source_rank("source").asc(),
        F.col("ts_event").asc_nulls_last(),
        F.col("price").asc_nulls_last(),
        F.col("size").asc_nulls_last(),
        F.col("is_buyer_maker").asc_nulls_last(),
    ])


# Reference SQL (DuckDB): one stored bar per row key by source precedence.
SILVER_UNION_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY trade_type, symbol, interval, ts_event
    ORDER BY CASE source WHEN 'archive' THEN 0 WHEN 'api_filled' THEN 1 WHEN 'ws_stream' THEN 2 ELSE 3 END,
             ingested_at DESC, ts_recv DESC,
             CASE WHEN close IS NULL OR isnan(close) THEN 1 ELSE 0 END, close) AS rn
  FROM kline_store)
WHERE rn = 1
"""

# Reference SQL (DuckDB): one normalized trade per trade key, archive first.
SILVER_TRADE_DEDUP_SQL = """
SELECT ts_event, price, size, side, trade_id, is_buyer_maker, agg_trade_id, rtype, source, trade_type, symbol, ts_date
FROM (SELECT *, row_number() OVER (PARTITION BY trade_type, symbol, rtype, trade_id
        ORDER BY CASE source WHEN 'archive' THEN 0 WHEN 'api_filled' THEN 1 WHEN 'ws_stream' THEN 2 ELSE 3 END,
                 ts_event NULLS LAST, price NULLS LAST, size NULLS LAST, is_buyer_maker NULLS LAST) AS rn
      FROM ({sink}) WHERE trade_id IS NOT NULL)
WHERE rn = 1
"""
