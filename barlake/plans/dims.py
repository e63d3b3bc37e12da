"""Writing the symbols and venues dimensions.

The symbols dimension is partitioned by market; a refresh overwrites only the
markets it brings (dynamic partition overwrite), so refreshing one market never
drops another's symbols.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barlake.operators import symbols as symbol_ops

SYMBOLS_DDL = ("symbol string, exchange string, base_asset string, quote_asset string, contract_type string, "
               "is_leverage boolean, is_stable_pair boolean, source string, status string, fetched_at bigint, "
               "trade_type string")
VENUES_DDL = ("venue string, trade_type string, exchange string, source string, symbol_count bigint, "
              "data_types string, fetched_at bigint")


def replace_market_partitions(spark: SparkSession, fresh: DataFrame, path: str) -> None:
    """Overwrite the ``trade_type`` partitions present in ``fresh``; others stay."""
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    fresh.write.mode("overwrite").partitionBy("trade_type").parquet(path)


def write_venues(venues: DataFrame, path: str) -> None:
    """Venues are one row per market and are rewritten whole."""
    venues.coalesce(1).write.mode("overwrite").parquet(path)


def read_symbols(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SYMBOLS_DDL).parquet(path)


def refresh_dimensions(spark: SparkSession, exchange_info: DataFrame, symbols_dir: str, venues_dir: str) -> None:
    """Rebuild the symbols of each market found in the latest snapshots
    (other markets stay) and the venues with a computed symbol count."""
    fresh = symbol_ops.metadata_refresh(exchange_info)
    cols = [c for c in symbol_ops.SYMBOLS_COLUMNS if c != "trade_type"] + ["trade_type"]
    replace_market_partitions(spark, fresh.select(*cols), symbols_dir)
    stored = read_symbols(spark, symbols_dir)
    write_venues(symbol_ops.venues_from_symbols(stored), venues_dir)
