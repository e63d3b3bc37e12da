"""Reading the landed input tables.

Each landed table is one Parquet dataset named after it inside a folder.
Parquet carries its schema, so nothing is inferred from text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LANDED_TABLES = (
    "remote_files",
    "local_files",
    "listing_pages",
    "kline_lines",
    "agg_trade_lines",
    "trade_lines",
    "funding_lines",
    "rest_pages",
    "exchange_info",
    "ws_messages",
    "minute_lines",
    "lineage_log",
    "kline_store",
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))
