"""The archive listing: typed file inventory, saved listing pages, and the
local files a load must read."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions import sqltext as sq
from barlake.functions.archive import with_path_parts

LISTING_SCHEMA = (
    "IsTruncated string, CommonPrefixes array<struct<Prefix:string>>, "
    "Contents array<struct<Key:string,LastModified:string,Size:string>>"
)


def archive_inventory(remote_files: DataFrame) -> DataFrame:
    """One typed row per archive file: market, frequency, data type, symbol,
    interval ('' when the file sits in the symbol folder), sidecar flag and the
    period in the file name. Directory placeholders are left out."""
    files = with_path_parts(remote_files.where(~F.col("key").endswith("/")), "key",
                            ("trade_type", "freq", "data_type", "symbol", "interval", "period"))
    return files.select(
        "key", "size", "last_modified", "trade_type", "freq", "data_type", "symbol", "interval",
        F.col("key").endswith(".CHECKSUM").alias("is_checksum"), "period",
    )


def listing_decode(listing_pages: DataFrame) -> DataFrame:
    """File entries and child prefixes of saved XML listing pages.

    Pages fetched twice give their rows twice, under their own page ids.
    """
    x = listing_pages.select("page_id", F.from_xml("body", LISTING_SCHEMA).alias("x"))
    truncated = F.coalesce(F.col("x.IsTruncated") == "true", F.lit(False))
    files = x.select("page_id", truncated.alias("is_truncated"), F.explode_outer("x.Contents").alias("c")).where(
        F.col("c").isNotNull()).select(
        "page_id", F.lit("file").alias("kind"), F.col("c.Key").alias("key"),
        F.col("c.Size").try_cast("bigint").alias("size"),
        F.try_to_timestamp(F.col("c.LastModified")).alias("last_modified"), "is_truncated")
    prefixes = x.select("page_id", truncated.alias("is_truncated"), F.explode_outer("x.CommonPrefixes").alias("p")).where(
        F.col("p").isNotNull()).select(
        "page_id", F.lit("prefix").alias("kind"), F.col("p.Prefix").alias("key"),
        F.lit(None).cast("bigint").alias("size"), F.lit(None).cast("timestamp").alias("last_modified"),
        "is_truncated")
    return files.unionByName(prefixes)


def listed_symbols(listing_pages: DataFrame, prefix: str) -> DataFrame:
    """Distinct symbol folder names under one listing prefix."""
    entries = listing_decode(listing_pages.where(F.col("prefix") == prefix)).where(F.col("kind") == "prefix")
    name = F.regexp_extract("key", r"([^/]+)/?$", 1)
    return entries.select(name.alias("symbol")).where(F.col("symbol") != "").distinct()


def symbol_list(remote_files: DataFrame) -> DataFrame:
    """Symbols per (market, frequency, data type), ranked in code-point order."""
    inv = archive_inventory(remote_files).where(F.col("symbol").isNotNull())
    d = inv.select("trade_type", "freq", "data_type", "symbol").distinct()
    w = Window.partitionBy("trade_type", "freq", "data_type").orderBy("symbol")
    return d.withColumn("rank", F.row_number().over(w).cast("int"))


def bronze_file_select(local_files: DataFrame, trade_type: str = "um", data_type: str = "klines",
                       interval: str | None = "1h", symbols: list[str] | None = None, lookback_days: int | None = 7,
                       as_of_day: str = "2025-05-01") -> DataFrame:
    """Local Bronze files a load must read.

    Zips and CSVs in each symbol's folder plus CSVs in its '_filled/' subfolder,
    whose name starts with '<symbol>-'. Funding reads the monthly folder, all
    else daily. A dated daily name older than the lookback is dropped; undated
    and monthly names are kept.
    """
    market_path = {"spot": "spot", "um": "futures/um", "cm": "futures/cm"}[trade_type]
    freq = "monthly" if data_type == "fundingRate" else "daily"
    base = f"data/{market_path}/{freq}/{data_type}/"
    sub = f"/{interval}" if interval else ""
    pattern = "^" + base.replace(".", r"\.") + r"([^/]+)" + sub + r"/(_filled/)?([^/]+)$"
    f = local_files.select("path").where(F.col("path").startswith(base))
    f = f.select(
        "path",
        F.regexp_extract("path", pattern, 1).alias("symbol"),
        (F.regexp_extract("path", pattern, 2) != "").alias("is_filled"),
        F.regexp_extract("path", pattern, 3).alias("_name"),
    ).where(F.col("symbol") != "")
    ext_ok = F.when(F.col("is_filled"), F.col("_name").endswith(".csv")).otherwise(
        F.col("_name").endswith(".zip") | F.col("_name").endswith(".csv"))
    f = f.where(ext_ok & F.col("_name").startswith(F.concat(F.col("symbol"), F.lit("-"))))
    if symbols is not None:
        f = f.where(F.col("symbol").isin(*symbols))
    if lookback_days is not None:
        day = F.try_to_date(F.nullif(F.regexp_extract("_name", r"([0-9]{4}-[0-9]{2}-[0-9]{2})", 1), F.lit("")),
                            "yyyy-MM-dd")
        cutoff = F.date_sub(F.to_date(F.lit(as_of_day)), lookback_days)
        f = f.where(day.isNull() | (day >= cutoff))
    return f.select("path", "symbol", "is_filled")


# ---- reference SQL (DuckDB) -------------------------------------------------------

ARCHIVE_INVENTORY_SQL = f"""
SELECT key, size, last_modified, {sq.path_market('key')} AS trade_type, {sq.path_freq('key')} AS freq,
  {sq.path_data_type('key')} AS data_type, {sq.path_symbol('key')} AS symbol, {sq.path_interval('key')} AS interval,
  ends_with(key, '.CHECKSUM') AS is_checksum,
  nullif(regexp_extract(regexp_extract(key, '([^/]*)$', 1), '-([0-9]{{4}}-[0-9]{{2}}(-[0-9]{{2}})?)\\.zip', 1), '')
    AS period
FROM remote_files WHERE NOT ends_with(key, '/')
"""

_SELECT_RE = "^data/futures/um/daily/klines/([^/]+)/1h/(_filled/)?([^/]+)$"

BRONZE_FILE_SELECT_SQL = f"""
SELECT path, symbol, is_filled FROM (
  SELECT path, regexp_extract(path, '{_SELECT_RE}', 1) AS symbol,
    regexp_extract(path, '{_SELECT_RE}', 2) <> '' AS is_filled, regexp_extract(path, '{_SELECT_RE}', 3) AS name
  FROM local_files WHERE regexp_matches(path, '{_SELECT_RE}'))
WHERE starts_with(name, symbol || '-')
  AND (CASE WHEN is_filled THEN ends_with(name, '.csv') ELSE ends_with(name, '.zip') OR ends_with(name, '.csv') END)
  AND coalesce(TRY_CAST(nullif(regexp_extract(name, '([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1), '') AS DATE)
               >= DATE '2025-04-24', true)
"""
