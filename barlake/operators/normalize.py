"""Bronze to Silver: typed bar, trade and funding rows with the shared metadata tail.

All transforms are stateless column expressions, so the same functions serve
batch tables and streams. Bad values become NULL and the row stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions import sqltext as sq
from barlake.functions.archive import exchange_of, with_path_parts
from barlake.functions.values import (
    decimal_of_stripped,
    integer_of_stripped,
    is_integer_text,
    maker_flag,
    strip_columns,
    taker_side,
    to_micros,
    utc_day_of_micros,
)

# Default load time of the jobs, 2025-05-01T00:00:00Z, in epoch µs.
DEFAULT_INGESTED_AT_US = 1_746_057_600_000_000

KLINE_COLUMNS = (
    "ts_event", "ts_recv", "open", "high", "low", "close", "volume", "quote_volume", "trade_count",
    "taker_buy_volume", "taker_buy_quote_volume",
)
TAIL_COLUMNS = ("source", "exchange", "trade_type", "symbol", "interval", "data_type", "ingested_at", "ts_date")
KLINE_TABLE_COLUMNS = KLINE_COLUMNS + TAIL_COLUMNS

TRADE_COLUMNS = ("ts_event", "ts_recv", "price", "size", "side", "trade_id", "is_buyer_maker", "agg_trade_id", "rtype")
TRADE_TABLE_COLUMNS = TRADE_COLUMNS + TAIL_COLUMNS

FUNDING_COLUMNS = ("ts_event", "ts_recv", "funding_rate", "mark_price", "funding_timestamp")
FUNDING_TABLE_COLUMNS = FUNDING_COLUMNS + TAIL_COLUMNS

KLINE_TABLE_DDL = (
    "ts_event bigint, ts_recv bigint, open double, high double, low double, close double, volume double, "
    "quote_volume double, trade_count bigint, taker_buy_volume double, taker_buy_quote_volume double, "
    "source string, exchange string, trade_type string, symbol string, interval string, data_type string, "
    "ingested_at bigint, ts_date date"
)
TRADE_TABLE_DDL = (
    "ts_event bigint, ts_recv bigint, price double, size double, side string, trade_id bigint, "
    "is_buyer_maker bigint, agg_trade_id bigint, rtype string, source string, exchange string, trade_type string, "
    "symbol string, interval string, data_type string, ingested_at bigint, ts_date date"
)
FUNDING_TABLE_DDL = (
    "ts_event bigint, ts_recv bigint, funding_rate double, mark_price double, funding_timestamp bigint, "
    "source string, exchange string, trade_type string, symbol string, interval string, data_type string, "
    "ingested_at bigint, ts_date date"
)


# Bronze fields each transform reads.
KLINE_FIELDS = ("open_time", "open", "high", "low", "close", "volume", "quote_volume", "count", "taker_buy_volume",
                "taker_buy_quote_volume")
AGG_TRADE_FIELDS = ("agg_trade_id", "price", "quantity", "transact_time", "is_buyer_maker")
RAW_TRADE_FIELDS = ("trade_id", "price", "qty", "time", "is_buyer_maker")


def distinct_lines(lines: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """One row per (file_key, line_no).

    Rows equal on (file_key, line_no) are exact copies, so a hash distinct over
    just the columns a job reads (which include the key) keeps one of each
    without carrying unused text through the shuffle.
    """
    if columns is not None:
        lines = lines.select(*dict.fromkeys(("file_key", "line_no", *columns)))
    return lines.distinct()


def with_path_columns(lines: DataFrame, path_col: str = "file_key") -> DataFrame:
    return with_path_parts(lines, path_col, ("trade_type", "symbol", "interval"))


def silver_tail(source: Column | str, data_type: str, ingested_at_us: int, interval: Column | None = None) -> dict[str, Column]:
    """The metadata tail shared by all three fact tables."""
    src = F.lit(source) if isinstance(source, str) else source
    return {
        "source": src,
        "exchange": exchange_of("trade_type"),
        "interval": F.coalesce(interval if interval is not None else F.col("interval"), F.lit("")),
        "data_type": F.lit(data_type),
        "ingested_at": F.lit(ingested_at_us).cast("bigint"),
        "ts_date": utc_day_of_micros("ts_event"),
    }


def klines_to_silver(bronze: DataFrame, source: Column | str = "archive",
                     ingested_at_us: int = DEFAULT_INGESTED_AT_US, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed bar rows from Bronze bar text columns.

    Expects ``open_time, open, high, low, close, volume, quote_volume, count,
    taker_buy_volume, taker_buy_quote_volume`` as text plus ``trade_type,
    symbol, interval``. ``close_time`` and ``ignore`` are dropped.
    """
    prices = ("open", "high", "low", "close", "volume", "quote_volume", "taker_buy_volume", "taker_buy_quote_volume")
    bronze = strip_columns(bronze, ("open_time", "count") + prices)
    typed = bronze.select(
        *keep,
        to_micros(integer_of_stripped("open_time")).alias("ts_event"),
        F.lit(ingested_at_us).cast("bigint").alias("ts_recv"),
        *[decimal_of_stripped(c).alias(c) for c in ("open", "high", "low", "close", "volume", "quote_volume")],
        integer_of_stripped("count").alias("trade_count"),
        decimal_of_stripped("taker_buy_volume").alias("taker_buy_volume"),
        decimal_of_stripped("taker_buy_quote_volume").alias("taker_buy_quote_volume"),
        "trade_type", "symbol", "interval",
    )
    return typed.withColumns(silver_tail(source, "klines", ingested_at_us)).select(*keep, *KLINE_TABLE_COLUMNS)


def silver_klines(kline_lines: DataFrame, ingested_at_us: int = DEFAULT_INGESTED_AT_US) -> DataFrame:
    """Archive bar lines as typed bar rows, keyed by (file_key, line_no).

    Header lines (an ``open_time`` that is not an integer) give no row; a line
    repeated under another line number gives two rows.
    """
    lines = distinct_lines(kline_lines, KLINE_FIELDS).where(is_integer_text("open_time"))
    return klines_to_silver(with_path_columns(lines), "archive", ingested_at_us, keep=("file_key", "line_no"))


def agg_trades_to_silver(bronze: DataFrame, source: Column | str = "archive",
                         ingested_at_us: int = DEFAULT_INGESTED_AT_US, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed trade rows from Bronze aggregate-trade text columns
    (``agg_trade_id, price, quantity, transact_time, is_buyer_maker`` plus
    ``trade_type, symbol``)."""
    bronze = strip_columns(bronze, ("transact_time", "price", "quantity", "agg_trade_id"))
    typed = bronze.select(
        *keep,
        to_micros(integer_of_stripped("transact_time")).alias("ts_event"),
        F.lit(ingested_at_us).cast("bigint").alias("ts_recv"),
        decimal_of_stripped("price").alias("price"),
        decimal_of_stripped("quantity").alias("size"),
        integer_of_stripped("agg_trade_id").alias("trade_id"),
        maker_flag("is_buyer_maker").alias("is_buyer_maker"),
        "trade_type", "symbol",
    )
    typed = typed.withColumns({
        "side": taker_side("is_buyer_maker"),
        "agg_trade_id": F.col("trade_id"),
        "rtype": F.lit("agg"),
    })
    return typed.withColumns(silver_tail(source, "aggTrades", ingested_at_us, F.lit(""))).select(*keep, *TRADE_TABLE_COLUMNS)


def raw_trades_to_silver(bronze: DataFrame, source: Column | str = "archive",
                         ingested_at_us: int = DEFAULT_INGESTED_AT_US, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed trade rows from Bronze raw-trade text columns
    (``trade_id, price, qty, time, is_buyer_maker`` plus ``trade_type, symbol``).
    ``rtype`` is 'trade' when the price parses, else NULL."""
    bronze = strip_columns(bronze, ("time", "price", "qty", "trade_id"))
    typed = bronze.select(
        *keep,
        to_micros(integer_of_stripped("time")).alias("ts_event"),
        F.lit(ingested_at_us).cast("bigint").alias("ts_recv"),
        decimal_of_stripped("price").alias("price"),
        decimal_of_stripped("qty").alias("size"),
        integer_of_stripped("trade_id").alias("trade_id"),
        maker_flag("is_buyer_maker").alias("is_buyer_maker"),
        "trade_type", "symbol",
    )
    typed = typed.withColumns({
        "side": taker_side("is_buyer_maker"),
        "agg_trade_id": F.lit(None).cast("bigint"),
        "rtype": F.when(F.col("price").isNotNull(), F.lit("trade")),
    })
    return typed.withColumns(silver_tail(source, "trades", ingested_at_us, F.lit(""))).select(*keep, *TRADE_TABLE_COLUMNS)


def funding_to_silver(bronze: DataFrame, source: Column | str = "archive",
                      ingested_at_us: int = DEFAULT_INGESTED_AT_US, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed funding rows from text columns ``funding_time, funding_rate,
    mark_price`` plus ``trade_type, symbol``."""
    bronze = strip_columns(bronze, ("funding_time", "funding_rate", "mark_price"))
    typed = bronze.select(
        *keep,
        to_micros(integer_of_stripped("funding_time")).alias("ts_event"),
        F.lit(ingested_at_us).cast("bigint").alias("ts_recv"),
        decimal_of_stripped("funding_rate").alias("funding_rate"),
        decimal_of_stripped("mark_price").alias("mark_price"),
        "trade_type", "symbol",
    ).withColumn("funding_timestamp", F.col("ts_event"))
    return typed.withColumns(silver_tail(source, "fundingRate", ingested_at_us, F.lit(""))).select(*keep, *FUNDING_TABLE_COLUMNS)


def archive_agg_trades(agg_trade_lines: DataFrame, ingested_at_us: int = DEFAULT_INGESTED_AT_US,
                       keep_line: bool = False, dedup_lines: bool = True) -> DataFrame:
    """Archive aggregate-trade lines as typed trade rows (headers dropped)."""
    lines = distinct_lines(agg_trade_lines, AGG_TRADE_FIELDS) if dedup_lines else agg_trade_lines
    lines = with_path_columns(lines.where(is_integer_text("agg_trade_id")))
    keep = ("file_key", "line_no") if keep_line else ()
    return agg_trades_to_silver(lines, "archive", ingested_at_us, keep=keep)


def archive_raw_trades(trade_lines: DataFrame, ingested_at_us: int = DEFAULT_INGESTED_AT_US,
                       keep_line: bool = False, dedup_lines: bool = True) -> DataFrame:
    lines = distinct_lines(trade_lines, RAW_TRADE_FIELDS) if dedup_lines else trade_lines
    lines = with_path_columns(lines.where(is_integer_text("trade_id")))
    keep = ("file_key", "line_no") if keep_line else ()
    return raw_trades_to_silver(lines, "archive", ingested_at_us, keep=keep)


def archive_funding(funding_lines: DataFrame, ingested_at_us: int = DEFAULT_INGESTED_AT_US,
                    dedup_lines: bool = True) -> DataFrame:
    lines = distinct_lines(funding_lines, ("calc_time", "last_funding_rate")) if dedup_lines else funding_lines
    lines = with_path_columns(lines.where(is_integer_text("calc_time")))
    bronze = lines.select(
        F.col("calc_time").alias("funding_time"),
        F.col("last_funding_rate").alias("funding_rate"),
        F.lit(None).cast("string").alias("mark_price"),
        "trade_type", "symbol",
    )
    return funding_to_silver(bronze, "archive", ingested_at_us)


def ts_normalize(agg_trade_lines: DataFrame) -> DataFrame:
    """Trade times in epoch µs, the unit decided per row, with the UTC day."""
    lines = strip_columns(distinct_lines(agg_trade_lines, ("transact_time",)), ("transact_time",))
    raw = integer_of_stripped("transact_time")
    return (
        lines.select("file_key", "line_no", raw.alias("ts_raw"))
        .where(F.col("ts_raw").isNotNull())
        .withColumn("ts_event", to_micros("ts_raw"))
        .withColumn("ts_date", utc_day_of_micros("ts_event"))
    )


# ---- reference SQL (DuckDB) -------------------------------------------------------

_AS_OF_US = str(DEFAULT_INGESTED_AT_US)

TS_NORMALIZE_SQL = f"""
SELECT file_key, line_no, ts_raw, {sq.micros('ts_raw')} AS ts_event, {sq.day_of_micros(sq.micros('ts_raw'))} AS ts_date
FROM (SELECT DISTINCT file_key, line_no, {sq.integer('transact_time')} AS ts_raw FROM agg_trade_lines)
WHERE ts_raw IS NOT NULL
"""

ARCHIVE_KLINES_CTE = f"""
kl AS (
  SELECT file_key, line_no, {sq.micros(sq.integer('open_time'))} AS ts_event,
    {sq.decimal('open')} AS open, {sq.decimal('high')} AS high, {sq.decimal('low')} AS low,
    {sq.decimal('close')} AS close, {sq.decimal('volume')} AS volume, {sq.decimal('quote_volume')} AS quote_volume,
    {sq.integer('count')} AS trade_count, {sq.decimal('taker_buy_volume')} AS taker_buy_volume,
    {sq.decimal('taker_buy_quote_volume')} AS taker_buy_quote_volume,
    {sq.path_market('file_key')} AS trade_type, {sq.path_symbol('file_key')} AS symbol,
    coalesce({sq.path_interval('file_key')}, '') AS interval
  FROM (SELECT DISTINCT * FROM kline_lines) WHERE {sq.is_integer('open_time')})
"""

SILVER_KLINES_SQL = "WITH " + ARCHIVE_KLINES_CTE + f"""
SELECT file_key, line_no, ts_event, {_AS_OF_US} AS ts_recv, open, high, low, close, volume, quote_volume,
  trade_count, taker_buy_volume, taker_buy_quote_volume, 'archive' AS source, {sq.exchange('trade_type')} AS exchange,
  trade_type, symbol, interval, 'klines' AS data_type, {_AS_OF_US} AS ingested_at,
  {sq.day_of_micros('ts_event')} AS ts_date
FROM kl
"""

ARCHIVE_AGG_TRADES_CTE = f"""
aggt AS (
  SELECT file_key, line_no, {sq.micros(sq.integer('transact_time'))} AS ts_event, {sq.decimal('price')} AS price,
    {sq.decimal('quantity')} AS size, {sq.integer('agg_trade_id')} AS trade_id,
    {sq.maker('is_buyer_maker')} AS is_buyer_maker, {sq.path_market('file_key')} AS trade_type,
    {sq.path_symbol('file_key')} AS symbol, 'archive' AS source
  FROM agg_trade_lines WHERE {sq.is_integer('agg_trade_id')})
"""

REST_AGG_TRADES_CTE = f"""
rt AS (
  SELECT {sq.micros(sq.integer("json_extract_string(o, '$.T')"))} AS ts_event,
    {sq.decimal("json_extract_string(o, '$.p')")} AS price, {sq.decimal("json_extract_string(o, '$.q')")} AS size,
    {sq.integer("json_extract_string(o, '$.a')")} AS trade_id, {sq.maker("json_extract_string(o, '$.m')")} AS is_buyer_maker,
    trade_type, symbol, 'api_filled' AS source
  FROM (SELECT trade_type, symbol, unnest(json_extract(body, '$[*]')) AS o FROM rest_pages
        WHERE venue = 'main' AND data_type = 'aggTrades' AND http_status = 200 AND json_valid(body)
          AND json_type(body) = 'ARRAY'))
"""

def _trade_select(src: str, rtype: str, agg_id: str, data_type: str) -> str:
    return f"""
SELECT ts_event, {_AS_OF_US} AS ts_recv, price, size, {sq.side('is_buyer_maker')} AS side, trade_id, is_buyer_maker,
  {agg_id} AS agg_trade_id, {rtype} AS rtype, source, {sq.exchange('trade_type')} AS exchange, trade_type, symbol,
  '' AS interval, '{data_type}' AS data_type, {_AS_OF_US} AS ingested_at, {sq.day_of_micros('ts_event')} AS ts_date
FROM {src}"""


SINK_AGG_TRADES_SQL = (
    "WITH " + ARCHIVE_AGG_TRADES_CTE.replace("FROM agg_trade_lines", "FROM (SELECT DISTINCT * FROM agg_trade_lines)")
    + "," + REST_AGG_TRADES_CTE
    + _trade_select("aggt", "'agg'", "trade_id", "aggTrades") + "\nUNION ALL"
    + _trade_select("rt", "'agg'", "trade_id", "aggTrades")
)

ARCHIVE_RAW_TRADES_CTE = f"""
tr AS (
  SELECT file_key, line_no, {sq.micros(sq.integer('time'))} AS ts_event, {sq.decimal('price')} AS price,
    {sq.decimal('qty')} AS size, {sq.integer('trade_id')} AS trade_id,
    {sq.maker('is_buyer_maker')} AS is_buyer_maker, {sq.path_market('file_key')} AS trade_type,
    {sq.path_symbol('file_key')} AS symbol, 'archive' AS source
  FROM trade_lines WHERE {sq.is_integer('trade_id')})
"""

SINK_RAW_TRADES_SQL = (
    "WITH " + ARCHIVE_RAW_TRADES_CTE.replace("FROM trade_lines", "FROM (SELECT DISTINCT * FROM trade_lines)")
    + _trade_select("tr", "CASE WHEN price IS NOT NULL THEN 'trade' END", "CAST(NULL AS BIGINT)", "trades")
)

SINK_FUNDING_SQL = f"""
WITH f AS (
  SELECT {sq.micros(sq.integer('calc_time'))} AS ts_event, {sq.decimal('last_funding_rate')} AS funding_rate,
    CAST(NULL AS DOUBLE) AS mark_price, {sq.path_market('file_key')} AS trade_type,
    {sq.path_symbol('file_key')} AS symbol, 'archive' AS source
  FROM (SELECT DISTINCT * FROM funding_lines) WHERE {sq.is_integer('calc_time')}
  UNION ALL
  SELECT {sq.micros(sq.integer("json_extract_string(o, '$.fundingTime')"))},
    {sq.decimal("json_extract_string(o, '$.fundingRate')")}, {sq.decimal("json_extract_string(o, '$.markPrice')")},
    trade_type, symbol, 'api_filled'
  FROM (SELECT trade_type, symbol, unnest(json_extract(body, '$[*]')) AS o FROM rest_pages
        WHERE venue = 'main' AND data_type = 'fundingRate' AND http_status = 200 AND json_valid(body)
          AND json_type(body) = 'ARRAY'))
SELECT ts_event, {_AS_OF_US} AS ts_recv, funding_rate, mark_price, ts_event AS funding_timestamp, source,
  {sq.exchange('trade_type')} AS exchange, trade_type, symbol, '' AS interval, 'fundingRate' AS data_type,
  {_AS_OF_US} AS ingested_at, {sq.day_of_micros('ts_event')} AS ts_date
FROM f
"""

SILVER_AGG_TRADES_SQL = f"SELECT * FROM ({SINK_AGG_TRADES_SQL}) WHERE source = 'archive'"
SILVER_TRADES_SQL = SINK_RAW_TRADES_SQL
SILVER_FUNDING_SQL = f"SELECT * FROM ({SINK_FUNDING_SQL}) WHERE source = 'archive'"
