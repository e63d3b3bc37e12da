"""Saved REST responses decoded into Bronze-shaped rows.

Pages are filtered on their typed columns first (venue, data type, status), so
only successful pages of the wanted kind reach the JSON parser. Error bodies
(an object where an array is expected) and empty arrays give no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions import sqltext as sq
from barlake.functions.archive import interval_ms_of
from barlake.functions.values import decimal_or_null, integer_or_null

BAR_FIELDS = (
    "open_time", "open", "high", "low", "close", "volume", "close_time", "quote_volume", "count",
    "taker_buy_volume", "taker_buy_quote_volume", "ignore",
)


def ok_pages(rest_pages: DataFrame, data_type: str, venue: str = "main") -> DataFrame:
    return rest_pages.where((F.col("venue") == venue) & (F.col("data_type") == data_type) & (F.col("http_status") == 200))


def rest_kline_decode(rest_pages: DataFrame) -> DataFrame:
    """One Bronze bar row per 12-element array of successful bar pages.

    Numbers arrive as JSON numbers or text and are kept as text; ``ignore`` is
    set to '0'.
    """
    pages = ok_pages(rest_pages, "klines").select(
        "page_id", "trade_type", "symbol", "interval",
        F.from_json("body", "array<array<string>>").alias("bars"),
    )
    bars = pages.select("page_id", "trade_type", "symbol", "interval", F.explode_outer("bars").alias("b")).where(
        F.col("b").isNotNull())
    fields = [F.try_element_at("b", F.lit(i + 1)).alias(name) for i, name in enumerate(BAR_FIELDS[:-1])]
    return bars.select("page_id", "trade_type", "symbol", "interval", *fields, F.lit("0").alias("ignore"))


def rest_agg_trade_decode(rest_pages: DataFrame) -> DataFrame:
    """One filled aggregate-trade row per object (keys a p q f l T m), as text."""
    pages = ok_pages(rest_pages, "aggTrades").select(
        "page_id", "trade_type", "symbol", F.from_json("body", "array<map<string,string>>").alias("trades"),
    )
    t = pages.select("page_id", "trade_type", "symbol", F.explode_outer("trades").alias("t")).where(
        F.col("t").isNotNull())
    keys = {"agg_trade_id": "a", "price": "p", "quantity": "q", "first_trade_id": "f", "last_trade_id": "l",
            "transact_time": "T", "is_buyer_maker": "m"}
    return t.select("page_id", "trade_type", "symbol",
                    *[F.try_element_at("t", F.lit(k)).alias(name) for name, k in keys.items()])


def rest_funding_text(rest_pages: DataFrame) -> DataFrame:
    """Funding objects as text fields ``symbol, funding_time, funding_rate, mark_price``."""
    pages = ok_pages(rest_pages, "fundingRate").select(
        "page_id", "trade_type", F.col("symbol").alias("page_symbol"),
        F.from_json("body", "array<map<string,string>>").alias("rows"),
    )
    r = pages.select("page_id", "trade_type", "page_symbol", F.explode_outer("rows").alias("r")).where(
        F.col("r").isNotNull())
    return r.select(
        "page_id", "trade_type", "page_symbol",
        F.coalesce(F.try_element_at("r", F.lit("symbol")), F.col("page_symbol")).alias("symbol"),
        F.try_element_at("r", F.lit("fundingTime")).alias("funding_time"),
        F.try_element_at("r", F.lit("fundingRate")).alias("funding_rate"),
        F.try_element_at("r", F.lit("markPrice")).alias("mark_price"),
    )


def rest_funding_decode(rest_pages: DataFrame) -> DataFrame:
    """Filled funding rows: time as ms, rate and mark price as doubles ('' is NULL)."""
    t = rest_funding_text(rest_pages)
    return t.select(
        "page_id", "trade_type", "symbol",
        integer_or_null("funding_time").alias("funding_time"),
        decimal_or_null("funding_rate").alias("funding_rate"),
        decimal_or_null("mark_price").alias("mark_price"),
    )


def ohlcv_widen(rest_pages: DataFrame) -> DataFrame:
    """Six-field bars of another venue widened to full bars.

    ``close_time = open_time + interval - 1 ms``; quote volume, trade count and
    taker volumes are zero.
    """
    pages = ok_pages(rest_pages, "ohlcv", venue="alt").select(
        "page_id", "trade_type", "symbol", "interval", F.from_json("body", "array<array<string>>").alias("bars"),
    )
    b = pages.select("page_id", "trade_type", "symbol", "interval", F.explode_outer("bars").alias("b")).where(
        F.col("b").isNotNull())
    open_time = integer_or_null(F.try_element_at("b", F.lit(1)))
    return b.select(
        "page_id", "trade_type", "symbol", "interval",
        open_time.alias("open_time"),
        *[decimal_or_null(F.try_element_at("b", F.lit(i))).alias(n)
          for i, n in ((2, "open"), (3, "high"), (4, "low"), (5, "close"), (6, "volume"))],
        (open_time + interval_ms_of("interval") - F.lit(1)).alias("close_time"),
        F.lit(0.0).alias("quote_volume"),
        F.lit(0).cast("bigint").alias("trade_count"),
        F.lit(0.0).alias("taker_buy_volume"),
        F.lit(0.0).alias("taker_buy_quote_volume"),
    )


# ---- reference SQL (DuckDB) -------------------------------------------------------

def _elements(data_type: str, venue: str = "main", cols: str = "page_id, trade_type, symbol, interval") -> str:
    return (f"(SELECT {cols}, unnest(json_extract(body, '$[*]')) AS x FROM rest_pages WHERE venue = '{venue}' "
            f"AND data_type = '{data_type}' AND http_status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY')")


REST_KLINE_DECODE_SQL = "SELECT page_id, trade_type, symbol, interval, " + ", ".join(
    f"json_extract_string(x, '$[{i}]') AS {n}" for i, n in enumerate(BAR_FIELDS[:-1])
) + ", '0' AS ignore FROM " + _elements("klines")

REST_AGG_TRADE_DECODE_SQL = "SELECT page_id, trade_type, symbol, " + ", ".join(
    f"json_extract_string(x, '$.{k}') AS {n}" for n, k in (
        ("agg_trade_id", "a"), ("price", "p"), ("quantity", "q"), ("first_trade_id", "f"), ("last_trade_id", "l"),
        ("transact_time", "T"), ("is_buyer_maker", "m"))
) + " FROM " + _elements("aggTrades", cols="page_id, trade_type, symbol")

REST_FUNDING_DECODE_SQL = f"""
SELECT page_id, trade_type, coalesce(json_extract_string(x, '$.symbol'), symbol) AS symbol,
  {sq.integer("json_extract_string(x, '$.fundingTime')")} AS funding_time,
  {sq.decimal("json_extract_string(x, '$.fundingRate')")} AS funding_rate,
  {sq.decimal("json_extract_string(x, '$.markPrice')")} AS mark_price
FROM {_elements("fundingRate", cols="page_id, trade_type, symbol")}
"""

OHLCV_WIDEN_SQL = f"""
SELECT page_id, trade_type, symbol, interval, ot AS open_time,
  {sq.decimal("json_extract_string(x, '$[1]')")} AS open, {sq.decimal("json_extract_string(x, '$[2]')")} AS high,
  {sq.decimal("json_extract_string(x, '$[3]')")} AS low, {sq.decimal("json_extract_string(x, '$[4]')")} AS close,
  {sq.decimal("json_extract_string(x, '$[5]')")} AS volume,
  ot + CASE interval WHEN '1m' THEN 60000 WHEN '15m' THEN 900000 WHEN '1h' THEN 3600000 WHEN '4h' THEN 14400000
                     WHEN '1d' THEN 86400000 END - 1 AS close_time,
  0.0 AS quote_volume, 0 AS trade_count, 0.0 AS taker_buy_volume, 0.0 AS taker_buy_quote_volume
FROM (SELECT *, {sq.integer("json_extract_string(x, '$[0]')")} AS ot FROM {_elements("ohlcv", venue="alt")})
"""
