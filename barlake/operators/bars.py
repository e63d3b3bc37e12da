"""Bars built from trades, daily roll-ups, VWAP and bar-level gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions import sqltext as sq
from barlake.functions.archive import interval_ms_of
from barlake.functions.values import MICROS_PER_DAY, MICROS_PER_HOUR, usable, utc_day_of_micros
from barlake.operators import normalize
from barlake.operators.dedup import keep_first, silver_union
from barlake.operators.normalize import archive_agg_trades, archive_raw_trades

# Month bars: spelled '1M' by the exchange's intervals and '1mo' in archive paths.
CALENDAR_MONTH_INTERVALS = ("1M", "1mo")

BAR_OUTPUT = (
    "trade_type", "symbol", "interval", "ts_event", "open", "high", "low", "close", "volume", "quote_volume",
    "trade_count", "taker_buy_volume", "taker_buy_quote_volume",
)


def unique_trades(trades_with_lines: DataFrame) -> DataFrame:
    """Each (trade_type, symbol, trade_id) once, its copy at the smallest
    (file_key, line_no); trades missing time, price or size are dropped."""
    one = keep_first(trades_with_lines, ("trade_type", "symbol", "trade_id"),
                     [F.col("file_key").asc(), F.col("line_no").asc()])
    return one.where(F.col("ts_event").isNotNull() & F.col("price").isNotNull() & F.col("size").isNotNull())


def trades_to_bars(trades: DataFrame, bucket_us: int = MICROS_PER_HOUR, interval: str = "1h") -> DataFrame:
    """OHLCV bars from typed trades, per (trade_type, symbol, time bucket).

    Open and close follow (ts_event, trade_id). All aggregates are partial
    (map-side) aggregates, so a hot symbol's hours are pre-reduced before the
    shuffle.
    """
    order_key = F.struct("ts_event", "trade_id")
    buy = F.col("side") == "buy"
    quote = F.col("price") * F.col("size")
    bucketed = trades.withColumn("bucket", F.col("ts_event") - F.pmod("ts_event", F.lit(bucket_us)))
    bars = bucketed.groupBy("trade_type", "symbol", "bucket").agg(
        F.min_by("price", order_key).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order_key).alias("close"),
        F.sum("size").alias("volume"),
        F.sum(quote).alias("quote_volume"),
        F.count(F.lit(1)).alias("trade_count"),
        F.sum(F.when(buy, F.col("size")).otherwise(F.lit(0.0))).alias("taker_buy_volume"),
        F.sum(F.when(buy, quote).otherwise(F.lit(0.0))).alias("taker_buy_quote_volume"),
    )
    return bars.select(
        "trade_type", "symbol", F.lit(interval).alias("interval"), F.col("bucket").alias("ts_event"),
        *BAR_OUTPUT[4:],
    )


def agg_trade_bars(agg_trade_lines: DataFrame) -> DataFrame:
    """Hourly bars from archive aggregate-trade lines of every symbol."""
    trades = archive_agg_trades(agg_trade_lines, keep_line=True, dedup_lines=False)
    return trades_to_bars(unique_trades(trades))


def raw_trade_bars(trade_lines: DataFrame) -> DataFrame:
    """Hourly bars from archive raw-trade lines."""
    trades = archive_raw_trades(trade_lines, keep_line=True, dedup_lines=False)
    return trades_to_bars(unique_trades(trades))


def daily_from_bars(bars: DataFrame) -> DataFrame:
    """Daily OHLCV from bars: open of the first bar, close of the last, extreme
    high and low, summed volume and trade count."""
    day = bars.withColumn("ts_date", utc_day_of_micros("ts_event"))
    return day.groupBy("trade_type", "symbol", "ts_date").agg(
        F.min_by("open", "ts_event").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "ts_event").alias("close"),
        F.sum("volume").alias("volume"),
        F.sum("trade_count").cast("bigint").alias("trade_count"),
    )


def trades_daily_ohlcv(agg_trade_lines: DataFrame) -> DataFrame:
    """Daily OHLCV per symbol from raw aggregate-trade lines through hourly bars."""
    return daily_from_bars(agg_trade_bars(agg_trade_lines))


def hourly_store_bars(kline_store: DataFrame) -> DataFrame:
    """Stored '1h' bars, one per row key by source precedence."""
    return silver_union(kline_store.where(F.col("interval") == "1h"))


def _clean(c: str):
    """The value when neither NULL nor NaN, else NULL."""
    return F.when(usable(c), F.col(c))


def daily_ohlcv(kline_store: DataFrame) -> DataFrame:
    """Daily open, high, low, close, volume and bar count per symbol and market
    from stored hourly bars. NULL and NaN values are left out of high, low and
    volume; open and close are the values of the first and last bar as stored."""
    bars = hourly_store_bars(kline_store)
    return bars.groupBy("trade_type", "symbol", "ts_date").agg(
        F.min_by("open", "ts_event").alias("open"),
        F.max(_clean("high")).alias("high"),
        F.min(_clean("low")).alias("low"),
        F.max_by("close", "ts_event").alias("close"),
        F.sum(_clean("volume")).alias("volume"),
        F.count(F.lit(1)).alias("bar_count"),
    )


def vwap_volatility(kline_store: DataFrame) -> DataFrame:
    """Daily volume-weighted average close, bar count and sample stddev of
    close per hourly series."""
    bars = hourly_store_bars(kline_store).where(usable("close") & usable("volume"))
    agg = bars.groupBy("trade_type", "symbol", "ts_date").agg(
        F.sum(F.col("volume") * F.col("close")).alias("_pv"),
        F.sum("volume").alias("_v"),
        F.count(F.lit(1)).alias("bar_count"),
        F.stddev_samp("close").alias("close_stddev"),
    )
    return agg.select("trade_type", "symbol", "ts_date", F.try_divide("_pv", "_v").alias("vwap"), "bar_count",
                      "close_stddev")


def bar_gaps(kline_store: DataFrame) -> DataFrame:
    """Runs of missing bars inside each stored series.

    Consecutive distinct times are paired in two bounded steps, so no task
    ever holds a whole series: within each (series, UTC day) the times are
    ordered and paired; across days, each present day's first time is paired
    with the previous present day's last time (one row per day). A step longer
    than the interval is a gap of ``step div interval - 1`` bars.
    """
    key = ("trade_type", "symbol", "interval")
    times = kline_store.select(*key, "ts_event").distinct().withColumn(
        "_day", ((F.col("ts_event") - F.pmod("ts_event", F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("bigint"))
    in_day = Window.partitionBy(*key, "_day").orderBy("ts_event")
    pairs_in_day = times.select(*key, F.lag("ts_event").over(in_day).alias("prev"), "ts_event")
    edges = times.groupBy(*key, "_day").agg(F.min("ts_event").alias("_first"), F.max("ts_event").alias("_last"))
    across = Window.partitionBy(*key).orderBy("_day")
    pairs_across = edges.select(*key, F.lag("_last").over(across).alias("prev"), F.col("_first").alias("ts_event"))
    pairs = pairs_in_day.unionByName(pairs_across).where(F.col("prev").isNotNull())
    fixed = pairs.withColumn("iv", interval_ms_of("interval") * F.lit(1000)).where(
        F.col("iv").isNotNull() & ((F.col("ts_event") - F.col("prev")) > F.col("iv")))
    fixed = fixed.select(
        *key,
        (F.col("prev") + F.col("iv")).alias("start_ts"),
        F.col("ts_event").alias("end_ts"),
        (F.expr("(ts_event - prev) div iv") - F.lit(1)).cast("bigint").alias("gap_size"),
    )
    # Month bars follow the calendar: the next bar opens one month later.
    months = pairs.where(F.col("interval").isin(*CALENDAR_MONTH_INTERVALS)).withColumns({
        "_a": utc_day_of_micros("prev"), "_b": utc_day_of_micros("ts_event")})
    months = months.withColumn("_m", F.floor(F.months_between("_b", "_a")).cast("bigint")).where(F.col("_m") > 1)
    months = months.select(
        *key,
        (F.unix_date(F.add_months("_a", 1)).cast("bigint") * F.lit(MICROS_PER_DAY)).alias("start_ts"),
        F.col("ts_event").alias("end_ts"),
        (F.col("_m") - F.lit(1)).alias("gap_size"),
    )
    return fixed.unionByName(months)


# Reference SQL (DuckDB) for the bar roll-ups over stored hourly bars.
_HOURLY_UNION_SQL = """
WITH h AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY trade_type, symbol, interval, ts_event
      ORDER BY CASE source WHEN 'archive' THEN 0 WHEN 'api_filled' THEN 1 WHEN 'ws_stream' THEN 2 ELSE 3 END,
               ingested_at DESC, ts_recv DESC, CASE WHEN close IS NULL OR isnan(close) THEN 1 ELSE 0 END, close) AS rn
    FROM kline_store WHERE interval = '1h') WHERE rn = 1)
"""

DAILY_OHLCV_SQL = _HOURLY_UNION_SQL + """
SELECT trade_type, symbol, ts_date,
  arg_min_null(open, ts_event) AS open,
  max(high) FILTER (WHERE high IS NOT NULL AND NOT isnan(high)) AS high,
  min(low) FILTER (WHERE low IS NOT NULL AND NOT isnan(low)) AS low,
  arg_max_null(close, ts_event) AS close,
  sum(volume) FILTER (WHERE volume IS NOT NULL AND NOT isnan(volume)) AS volume,
  count(*) AS bar_count
FROM h GROUP BY ALL
"""

VWAP_VOLATILITY_SQL = _HOURLY_UNION_SQL + """
SELECT trade_type, symbol, ts_date,
  CASE WHEN sum(volume) = 0 THEN NULL ELSE sum(volume * close) / sum(volume) END AS vwap,
  count(*) AS bar_count, stddev_samp(close) AS close_stddev
FROM h WHERE close IS NOT NULL AND NOT isnan(close) AND volume IS NOT NULL AND NOT isnan(volume)
GROUP BY ALL
"""

BAR_GAPS_SQL = """
WITH t AS (SELECT DISTINCT trade_type, symbol, interval, ts_event,
  CASE interval WHEN '15m' THEN 900000000 WHEN '1h' THEN 3600000000 WHEN '4h' THEN 14400000000
    WHEN '1d' THEN 86400000000 END AS iv FROM kline_store),
p AS (SELECT *, lag(ts_event) OVER (PARTITION BY trade_type, symbol, interval ORDER BY ts_event) AS prev FROM t)
SELECT trade_type, symbol, interval, prev + iv AS start_ts, ts_event AS end_ts, (ts_event - prev) // iv - 1 AS gap_size
FROM p WHERE prev IS NOT NULL AND iv IS NOT NULL AND ts_event - prev > iv
"""


def _bars_from_trades_sql(trades_cte: str, name: str) -> str:
    """Hourly bars over the unique trades of one archive trade CTE."""
    return "WITH " + trades_cte + f""",
u AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trade_type, symbol, trade_id
                                               ORDER BY file_key, line_no) AS rn FROM {name})
  WHERE rn = 1 AND ts_event IS NOT NULL AND price IS NOT NULL AND size IS NOT NULL),
b AS (
  SELECT trade_type, symbol, '1h' AS interval, ts_event // 3600000000 * 3600000000 AS ts_event,
    first(price ORDER BY ts_event, trade_id) AS open, max(price) AS high, min(price) AS low,
    last(price ORDER BY ts_event, trade_id) AS close, sum(size) AS volume, sum(price * size) AS quote_volume,
    count(*) AS trade_count,
    sum(CASE WHEN {sq.side(sq.maker_column)} = 'buy' THEN size ELSE 0 END) AS taker_buy_volume,
    sum(CASE WHEN {sq.side(sq.maker_column)} = 'buy' THEN price * size ELSE 0 END) AS taker_buy_quote_volume
  FROM u GROUP BY trade_type, symbol, ts_event // 3600000000 * 3600000000)
"""


TRADES_TO_BARS_SQL = _bars_from_trades_sql(normalize.ARCHIVE_AGG_TRADES_CTE, "aggt") + "SELECT * FROM b"

RAW_TRADES_TO_BARS_SQL = _bars_from_trades_sql(normalize.ARCHIVE_RAW_TRADES_CTE, "tr") + "SELECT * FROM b"

TRADES_DAILY_OHLCV_SQL = _bars_from_trades_sql(normalize.ARCHIVE_AGG_TRADES_CTE, "aggt") + f"""
SELECT trade_type, symbol, {sq.day_of_micros('ts_event')} AS ts_date, first(open ORDER BY ts_event) AS open,
  max(high) AS high, min(low) AS low, last(close ORDER BY ts_event) AS close, sum(volume) AS volume,
  sum(trade_count) AS trade_count
FROM b GROUP BY ALL
"""
