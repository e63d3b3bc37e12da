"""Symbol universe: parsing, filtering, the symbols and venues dimensions, and
exchange-information snapshots.

Symbol tables are small next to the fact tables (thousands of rows), but every
job here is still a DataFrame job over all markets at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions import sqltext as sq
from barlake.functions.archive import MARKETS, exchange_of
from barlake.functions.symbols import (
    QUOTE_ASSETS,
    QUOTE_OVERRIDES,
    STABLECOINS,
    cm_fields,
    market_fields,
    spot_fields,
    um_fields,
)
from barlake.sources.listing import archive_inventory, listed_symbols

DEFAULT_FETCHED_AT_MS = 1_746_057_600_000
DEFAULT_TTL_S = 3600

SYMBOLS_COLUMNS = ("symbol", "trade_type", "exchange", "base_asset", "quote_asset", "contract_type", "is_leverage",
                   "is_stable_pair", "source", "status", "fetched_at")


def archive_symbols(remote_files: DataFrame) -> DataFrame:
    """Distinct (trade_type, symbol) of the archive's symbol folders."""
    inv = archive_inventory(remote_files).where(F.col("symbol").isNotNull())
    return inv.select("trade_type", "symbol").distinct()


def parse_spot(symbols: DataFrame) -> DataFrame:
    f = spot_fields("symbol")
    return symbols.select("symbol", *[f[k].alias(k) for k in ("base_asset", "quote_asset", "is_leverage",
                                                              "is_stable_pair")])


def parse_um(symbols: DataFrame) -> DataFrame:
    f = um_fields("symbol")
    return symbols.select("symbol", *[f[k].alias(k) for k in ("base_asset", "quote_asset", "contract_type",
                                                              "is_stable_pair")])


def parse_cm(symbols: DataFrame) -> DataFrame:
    f = cm_fields("symbol")
    return symbols.select("symbol", *[f[k].alias(k) for k in ("base_asset", "quote_asset", "contract_type")])


def parsed_archive_symbols(remote_files: DataFrame) -> DataFrame:
    """Every archive symbol with its market's parse (NULL fields when it fails)."""
    s = archive_symbols(remote_files)
    return s.withColumns(market_fields("trade_type", "symbol"))


def filter_bucket(trade_type: str | Column, quote_assets: list[str] | None = ("USDT",), exclude_leverage: bool = True,
                  exclude_stable_pairs: bool = True, contract_type: str | None = "perpetual") -> Column:
    """'unmatched' when the symbol did not parse, 'matched' when every option
    the market honors passes, else 'filtered_out'. Spot honors quotes,
    leverage and stable pairs; um quotes, contract type and stable pairs; cm
    only the contract type. Expects the parsed columns."""
    t = trade_type if isinstance(trade_type, Column) else F.col(trade_type)
    quote_ok = F.col("quote_asset").isin(*quote_assets) if quote_assets else F.lit(True)
    lev_ok = ~F.coalesce(F.col("is_leverage"), F.lit(False)) if exclude_leverage else F.lit(True)
    stable_ok = ~F.coalesce(F.col("is_stable_pair"), F.lit(False)) if exclude_stable_pairs else F.lit(True)
    contract_ok = (F.col("contract_type") == contract_type) if contract_type else F.lit(True)
    passes = (F.when(t == "spot", quote_ok & lev_ok & stable_ok)
              .when(t == "um", quote_ok & contract_ok & stable_ok)
              .when(t == "cm", contract_ok)
              .otherwise(F.lit(False)))
    return (F.when(F.col("quote_asset").isNull(), F.lit("unmatched"))
            .when(passes, F.lit("matched")).otherwise(F.lit("filtered_out")))


def symbol_filter(remote_files: DataFrame, quote_assets: list[str] | None = ("USDT",), exclude_leverage: bool = True,
                  exclude_stable_pairs: bool = True, contract_type: str | None = "perpetual") -> DataFrame:
    """Every archive symbol of every market labeled by the market's filter."""
    p = parsed_archive_symbols(remote_files)
    bucket = filter_bucket("trade_type", quote_assets, exclude_leverage, exclude_stable_pairs, contract_type)
    return p.select("trade_type", "symbol", bucket.alias("bucket"))


def bucket_counts(labeled: DataFrame) -> DataFrame:
    """Symbols per label, and per market where the rows tell it."""
    keys = [c for c in ("trade_type", "bucket") if c in labeled.columns]
    return labeled.groupBy(*keys).agg(F.count(F.lit(1)).alias("symbols")).orderBy(*keys)


def matched_symbols(labeled: DataFrame) -> DataFrame:
    """The symbols that pass the filter, sorted. A market has some thousands of
    symbols; gathering them keeps the filter from being evaluated twice."""
    markets = [c for c in ("trade_type",) if c in labeled.columns]
    passing = F.sort_array(F.collect_list(F.when(F.col("bucket") == "matched", F.col("symbol"))))
    found = labeled.groupBy(*markets).agg(passing.alias("symbols"))
    return (found.orderBy(*markets) if markets else found).select(*markets, F.explode("symbols").alias("symbol"))


def list_symbols_filtered(listing_pages: DataFrame, prefix: str = "data/spot/daily/klines/",
                          trade_type: str = "spot", quote_assets: list[str] | None = ("USDT",),
                          exclude_leverage: bool = True, exclude_stable_pairs: bool = True,
                          contract_type: str | None = None) -> DataFrame:
    """Symbols of one listing folder, parsed by the market's rule and labeled
    by the filter."""
    s = listed_symbols(listing_pages, prefix).withColumn("trade_type", F.lit(trade_type))
    p = s.withColumns(market_fields("trade_type", "symbol"))
    bucket = filter_bucket("trade_type", quote_assets, exclude_leverage, exclude_stable_pairs, contract_type)
    return p.select("symbol", bucket.alias("bucket"))


def symbols_dim(remote_files: DataFrame, fetched_at_ms: int = DEFAULT_FETCHED_AT_MS) -> DataFrame:
    """The symbols dimension from parsed archive symbols; unparsed ones are left out."""
    p = parsed_archive_symbols(remote_files).where(F.col("quote_asset").isNotNull())
    return p.select(
        "symbol", "trade_type", exchange_of("trade_type").alias("exchange"), "base_asset", "quote_asset",
        "contract_type", "is_leverage", "is_stable_pair", F.lit("archive").alias("source"),
        F.lit("trading").alias("status"), F.lit(fetched_at_ms).cast("bigint").alias("fetched_at"),
    )


def venues_dim(remote_files: DataFrame, fetched_at_ms: int = DEFAULT_FETCHED_AT_MS) -> DataFrame:
    """One venue row per market: its data types and parsed symbol count."""
    inv = archive_inventory(remote_files).where(F.col("trade_type").isNotNull())
    parsed = inv.select("trade_type", "data_type", "symbol").withColumns(market_fields("trade_type", "symbol"))
    agg = parsed.groupBy("trade_type").agg(
        F.count_distinct(F.when(F.col("quote_asset").isNotNull(), F.col("symbol"))).alias("symbol_count"),
        F.array_join(F.sort_array(F.collect_set("data_type")), ",").alias("data_types"),
    )
    return agg.select(
        F.col("trade_type").alias("venue"), "trade_type", exchange_of("trade_type").alias("exchange"),
        F.lit("archive").alias("source"), "symbol_count", "data_types",
        F.lit(fetched_at_ms).cast("bigint").alias("fetched_at"),
    )


def venues_from_symbols(symbols: DataFrame, data_types: str = "", fetched_at_ms: int = DEFAULT_FETCHED_AT_MS) -> DataFrame:
    """Venue rows with a computed symbol count per market of a symbols dimension."""
    agg = symbols.groupBy("trade_type").agg(F.count_distinct("symbol").alias("symbol_count"))
    return agg.select(
        F.col("trade_type").alias("venue"), "trade_type", exchange_of("trade_type").alias("exchange"),
        F.lit("api").alias("source"), "symbol_count", F.lit(data_types).alias("data_types"),
        F.lit(fetched_at_ms).cast("bigint").alias("fetched_at"),
    )


# ---- exchange-information snapshots -----------------------------------------

def snapshot_entries(exchange_info: DataFrame) -> DataFrame:
    """Every symbols[] entry of every snapshot, with its position."""
    j = exchange_info.select("snapshot_id", "trade_type", "fetched_at",
                             F.from_json("body", "struct<symbols:array<map<string,string>>>").alias("j"))
    e = j.select("snapshot_id", "trade_type", "fetched_at", F.posexplode_outer("j.symbols").alias("pos", "e")).where(
        F.col("e").isNotNull())
    contract = F.try_element_at("e", F.lit("contractType"))
    status = F.try_element_at("e", F.lit("status"))
    return e.select(
        "snapshot_id", "trade_type", "pos",
        F.try_element_at("e", F.lit("symbol")).alias("symbol"),
        F.try_element_at("e", F.lit("baseAsset")).alias("base_asset"),
        F.try_element_at("e", F.lit("quoteAsset")).alias("quote_asset"),
        F.coalesce(F.lower(contract), F.lit("")).alias("contract_type"),
        F.coalesce(F.lower(status), F.lit("trading")).alias("status"),
        "fetched_at",
        F.lit("api").alias("source"),
    )


def exchange_info_decode(exchange_info: DataFrame, allow: list[str] | None = None) -> DataFrame:
    """One symbols row per entry of every snapshot, optionally only allowed symbols."""
    e = snapshot_entries(exchange_info)
    if allow is not None:
        e = e.where(F.col("symbol").isin(*allow))
    return e.select("snapshot_id", "trade_type", "symbol", "base_asset", "quote_asset", "contract_type", "status",
                    "fetched_at", "source")


def latest_snapshots(exchange_info: DataFrame, earliest: bool = False) -> DataFrame:
    """The newest (or oldest) snapshot per market. On equal fetch times the
    greater id is the later snapshot."""
    order = ([F.col("fetched_at").asc(), F.col("snapshot_id").asc()] if earliest
             else [F.col("fetched_at").desc(), F.col("snapshot_id").desc()])
    w = Window.partitionBy("trade_type").orderBy(*order)
    return exchange_info.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def snapshot_symbols(snapshots: DataFrame) -> DataFrame:
    """One row per distinct symbol of each snapshot, its first entry winning."""
    e = snapshot_entries(snapshots).where(F.col("symbol").isNotNull())
    w = Window.partitionBy("trade_type", "symbol").orderBy("snapshot_id", "pos")
    return e.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn", "pos")


def metadata_refresh(exchange_info: DataFrame) -> DataFrame:
    """The symbols dimension from each market's latest snapshot."""
    s = snapshot_symbols(latest_snapshots(exchange_info))
    return s.select(
        "symbol", "trade_type", exchange_of("trade_type").alias("exchange"), "base_asset", "quote_asset",
        "contract_type", F.lit(False).alias("is_leverage"), F.lit(False).alias("is_stable_pair"), "source",
        "status", "fetched_at",
    )


def replace_markets(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Stored rows of markets absent from ``fresh``, plus all of ``fresh``:
    refreshing one market never touches the others."""
    refreshed = fresh.select("trade_type").distinct()
    kept = stored.join(refreshed, "trade_type", "left_anti")
    return kept.unionByName(fresh.select(*stored.columns))


def symbol_catalog_query(symbols: DataFrame, trade_type: str | None = "um", quote_assets: list[str] | None = ("usdt",),
                         exclude_leverage: bool = True, exclude_stable_pairs: bool = True,
                         contract_type: str | None = "perpetual") -> DataFrame:
    """The stored dimension filtered by market, upper-cased quotes, flags (NULL
    counts as false) and contract type, ordered by symbol. Every option
    applies to every market."""
    q = symbols
    if trade_type:
        q = q.where(F.col("trade_type") == trade_type)
    if quote_assets:
        q = q.where(F.col("quote_asset").isin(*[a.upper() for a in quote_assets]))
    if exclude_leverage:
        q = q.where(~F.coalesce(F.col("is_leverage"), F.lit(False)))
    if exclude_stable_pairs:
        q = q.where(~F.coalesce(F.col("is_stable_pair"), F.lit(False)))
    if contract_type:
        q = q.where(F.col("contract_type") == contract_type)
    return q.orderBy("symbol")


def metadata_staleness(exchange_info: DataFrame, now_ms: int = DEFAULT_FETCHED_AT_MS,
                       ttl_s: int = DEFAULT_TTL_S) -> DataFrame:
    """Per market, the newest fetch time (0 when none) and whether it is older
    than the cache lifetime. One aggregate, then one row per market."""
    agg = exchange_info.agg(*[
        F.coalesce(F.max(F.when(F.col("trade_type") == m, F.col("fetched_at"))), F.lit(0)).cast("bigint").alias(m)
        for m in MARKETS
    ])
    stack = "stack({n}, {pairs}) as (trade_type, last_fetched_at)".format(
        n=len(MARKETS), pairs=", ".join(f"'{m}', `{m}`" for m in MARKETS))
    rows = agg.selectExpr(stack)
    return rows.withColumn("is_stale", (F.lit(now_ms) - F.col("last_fetched_at")) > F.lit(ttl_s * 1000))


# ---- reference SQL (DuckDB) -------------------------------------------------------

def _quote_sql(cleaned: str) -> str:
    overrides = " ".join(f"WHEN '{s}' THEN '{q}'" for s, q in QUOTE_OVERRIDES.items())
    split = "^(.+?)(" + "|".join(QUOTE_ASSETS) + ")$"
    return f"coalesce(CASE {cleaned} {overrides} END, nullif(regexp_extract({cleaned}, '{split}', 2), ''))"


_STABLE = ", ".join(f"'{s}'" for s in STABLECOINS)
_SETTLED = "regexp_replace(symbol, '_?SETTLED[0-9]*$', '')"

ARCHIVE_SYMBOLS_CTE = f"""
sy AS (
  SELECT DISTINCT {sq.path_market('key')} AS trade_type, {sq.path_symbol('key')} AS symbol FROM remote_files
  WHERE NOT ends_with(key, '/') AND {sq.path_symbol('key')} IS NOT NULL),
cl AS (
  SELECT trade_type, symbol, {_SETTLED} AS cleaned,
    CASE WHEN trade_type = 'um' THEN split_part({_SETTLED}, '_', 1) ELSE {_SETTLED} END AS head
  FROM sy),
qt AS (SELECT *, {_quote_sql('head')} AS q FROM cl),
parsed AS (
  SELECT trade_type, symbol,
    CASE WHEN trade_type IN ('spot', 'um') THEN left(head, length(head) - length(q))
         WHEN trade_type = 'cm' AND ok_cm THEN left(split_part(cleaned, '_', 1), length(split_part(cleaned, '_', 1)) - 3)
    END AS base_asset,
    CASE WHEN trade_type IN ('spot', 'um') THEN q WHEN trade_type = 'cm' AND ok_cm THEN 'USD' END AS quote_asset,
    CASE WHEN trade_type = 'um' AND q IS NOT NULL THEN (CASE WHEN contains(cleaned, '_') THEN 'delivery' ELSE 'perpetual' END)
         WHEN trade_type = 'cm' AND ok_cm THEN cm_kind
         WHEN trade_type = 'spot' AND q IS NOT NULL THEN '' END AS contract_type
  FROM (SELECT *,
          CASE WHEN substr(cleaned, strpos(cleaned, '_') + 1) = 'PERP' THEN 'perpetual'
               WHEN regexp_matches(substr(cleaned, strpos(cleaned, '_') + 1), '^[0-9]+$') THEN 'delivery' END AS cm_kind,
          contains(cleaned, '_') AND ends_with(split_part(cleaned, '_', 1), 'USD')
            AND length(split_part(cleaned, '_', 1)) > 3
            AND (substr(cleaned, strpos(cleaned, '_') + 1) = 'PERP'
                 OR regexp_matches(substr(cleaned, strpos(cleaned, '_') + 1), '^[0-9]+$')) AS ok_cm
        FROM qt)),
flags AS (
  SELECT *,
    CASE WHEN quote_asset IS NULL THEN NULL WHEN trade_type = 'spot'
      THEN regexp_matches(base_asset, '(UP|DOWN|BULL|BEAR)$') AND base_asset NOT IN ('JUP', 'SYRUP') ELSE false END
      AS is_leverage,
    CASE WHEN quote_asset IS NULL THEN NULL WHEN trade_type = 'cm' THEN false
      ELSE base_asset IN ({_STABLE}) AND quote_asset IN ({_STABLE}) END AS is_stable_pair
  FROM parsed)
"""

SYMBOL_PARSE_SPOT_SQL = "WITH " + ARCHIVE_SYMBOLS_CTE + """
SELECT symbol, base_asset, quote_asset, is_leverage, is_stable_pair FROM flags WHERE trade_type = 'spot'
"""

SYMBOL_PARSE_UM_SQL = "WITH " + ARCHIVE_SYMBOLS_CTE + """
SELECT symbol, base_asset, quote_asset, contract_type, is_stable_pair FROM flags WHERE trade_type = 'um'
"""

SYMBOL_PARSE_CM_SQL = "WITH " + ARCHIVE_SYMBOLS_CTE + """
SELECT symbol, base_asset, quote_asset, contract_type FROM flags WHERE trade_type = 'cm'
"""

SYMBOL_FILTER_SQL = "WITH " + ARCHIVE_SYMBOLS_CTE + """
SELECT trade_type, symbol,
  CASE WHEN quote_asset IS NULL THEN 'unmatched'
       WHEN trade_type = 'spot' AND quote_asset = 'USDT' AND NOT is_leverage AND NOT is_stable_pair THEN 'matched'
       WHEN trade_type = 'um' AND quote_asset = 'USDT' AND contract_type = 'perpetual' AND NOT is_stable_pair
         THEN 'matched'
       WHEN trade_type = 'cm' AND contract_type = 'perpetual' THEN 'matched'
       ELSE 'filtered_out' END AS bucket
FROM flags
"""

SYMBOLS_DIM_SQL = "WITH " + ARCHIVE_SYMBOLS_CTE + f"""
SELECT symbol, trade_type, {sq.exchange('trade_type')} AS exchange, base_asset, quote_asset, contract_type,
  is_leverage, is_stable_pair, 'archive' AS source, 'trading' AS status, 1746057600000 AS fetched_at
FROM flags WHERE quote_asset IS NOT NULL
"""

VENUES_DIM_SQL = "WITH " + ARCHIVE_SYMBOLS_CTE + f""",
dt AS (
  SELECT {sq.path_market('key')} AS trade_type, string_agg(DISTINCT {sq.path_data_type('key')}, ','
           ORDER BY {sq.path_data_type('key')}) AS data_types
  FROM remote_files WHERE NOT ends_with(key, '/') AND {sq.path_market('key')} IS NOT NULL GROUP BY 1)
SELECT dt.trade_type AS venue, dt.trade_type, {sq.exchange('dt.trade_type')} AS exchange, 'archive' AS source,
  (SELECT count(DISTINCT symbol) FROM flags f WHERE f.trade_type = dt.trade_type AND f.quote_asset IS NOT NULL)
    AS symbol_count,
  data_types, 1746057600000 AS fetched_at
FROM dt
"""

SYMBOL_LIST_SQL = f"""
WITH d AS (
  SELECT DISTINCT {sq.path_market('key')} AS trade_type, {sq.path_freq('key')} AS freq,
    {sq.path_data_type('key')} AS data_type, {sq.path_symbol('key')} AS symbol
  FROM remote_files WHERE NOT ends_with(key, '/') AND {sq.path_symbol('key')} IS NOT NULL)
SELECT *, CAST(row_number() OVER (PARTITION BY trade_type, freq, data_type ORDER BY symbol) AS INTEGER) AS rank FROM d
"""

_ENTRIES = """
entries AS (
  SELECT snapshot_id, trade_type, fetched_at, e, pos FROM (
    SELECT snapshot_id, trade_type, fetched_at, unnest(json_extract(body, '$.symbols[*]')) AS e,
      generate_subscripts(json_extract(body, '$.symbols[*]'), 1) AS pos
    FROM exchange_info)),
decoded AS (
  SELECT snapshot_id, trade_type, pos, json_extract_string(e, '$.symbol') AS symbol,
    json_extract_string(e, '$.baseAsset') AS base_asset, json_extract_string(e, '$.quoteAsset') AS quote_asset,
    coalesce(lower(json_extract_string(e, '$.contractType')), '') AS contract_type,
    coalesce(lower(json_extract_string(e, '$.status')), 'trading') AS status, fetched_at, 'api' AS source
  FROM entries)
"""

EXCHANGE_INFO_DECODE_SQL = "WITH " + _ENTRIES + """
SELECT snapshot_id, trade_type, symbol, base_asset, quote_asset, contract_type, status, fetched_at, source FROM decoded
"""

METADATA_REFRESH_SQL = "WITH " + _ENTRIES + f""",
latest AS (
  SELECT snapshot_id FROM (SELECT snapshot_id, row_number() OVER (PARTITION BY trade_type
    ORDER BY fetched_at DESC, snapshot_id DESC) AS rn FROM exchange_info) WHERE rn = 1),
firsts AS (
  SELECT * FROM (SELECT d.*, row_number() OVER (PARTITION BY trade_type, symbol ORDER BY pos) AS rn
                 FROM decoded d JOIN latest USING (snapshot_id) WHERE symbol IS NOT NULL) WHERE rn = 1)
SELECT symbol, trade_type, {sq.exchange('trade_type')} AS exchange, base_asset, quote_asset, contract_type,
  false AS is_leverage, false AS is_stable_pair, source, status, fetched_at
FROM firsts
"""

SYMBOL_CATALOG_QUERY_SQL = "SELECT symbol, trade_type, base_asset, quote_asset, contract_type, status FROM (" + \
    METADATA_REFRESH_SQL + """) WHERE trade_type = 'um' AND quote_asset IN ('USDT') AND NOT coalesce(is_leverage, false)
  AND NOT coalesce(is_stable_pair, false) AND contract_type = 'perpetual'
"""

METADATA_STALENESS_SQL = """
SELECT m.trade_type, coalesce(max(e.fetched_at), 0) AS last_fetched_at,
  1746057600000 - coalesce(max(e.fetched_at), 0) > 3600 * 1000 AS is_stale
FROM (VALUES ('spot'), ('um'), ('cm')) m(trade_type) LEFT JOIN exchange_info e USING (trade_type)
GROUP BY m.trade_type
"""
