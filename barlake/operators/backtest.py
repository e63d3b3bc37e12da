"""Point-in-time bars: what was known when a bar ended, and nothing later."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.archive import interval_micros
from barlake.functions.values import utc_day_of_micros
from barlake.operators.dedup import BAR_KEY, keep_first, source_rank
from barlake.operators.normalize import SILVER_FUNDING_SQL

VALUES = ("open", "high", "low", "close", "volume")
MARKET = ("trade_type", "symbol")


def first_recorded(bars: DataFrame) -> DataFrame:
    """Each bar from the copy that was recorded first, so corrections never show."""
    return keep_first(bars, BAR_KEY, [
        F.col("ingested_at").asc_nulls_last(), source_rank("source").asc(),
        *[F.nullif(c, F.lit(float("nan"))).asc_nulls_last() for c in VALUES]])


def backtest_klines(bars: DataFrame, funding: DataFrame) -> DataFrame:
    """First-recorded bars with the time from which they are known and the newest
    funding rate at that time.

    A funding event holds from its time to the next one's. It is matched on every
    day it holds, so the join has a key per series and day, and a liquid symbol is
    spread over many tasks."""
    known = first_recorded(bars).withColumn("available_at", F.try_add(F.col("ts_event"), interval_micros("interval")))
    known = known.withColumn("_day", utc_day_of_micros("available_at"))

    events = (funding.where("funding_rate is not null and ts_event is not null").groupBy(*MARKET, "ts_event")
              .agg(F.min("funding_rate").alias("funding_rate")).withColumnRenamed("ts_event", "funding_ts"))
    following = F.lead("funding_ts").over(Window.partitionBy(*MARKET).orderBy("funding_ts"))
    last = known.groupBy(*MARKET).agg(F.max("available_at").alias("_last"))
    held = (events.withColumn("_next", following).join(last, list(MARKET))
            .withColumn("_until", F.coalesce(F.col("_next") - 1, F.greatest("_last", "funding_ts")))
            .select(*MARKET, "funding_ts", "funding_rate", "_next", F.explode(F.sequence(
                utc_day_of_micros("funding_ts"), utc_day_of_micros("_until"))).alias("_day")))
    fits = ((known["available_at"] >= held["funding_ts"])
            & (held["_next"].isNull() | (known["available_at"] < held["_next"])))
    same = [known[c] == held[c] for c in (*MARKET, "_day")]
    joined = known.join(held, same[0] & same[1] & same[2] & fits, "left")
    return joined.select(*[known[c] for c in (*BAR_KEY, "available_at", *VALUES)], "funding_rate", "funding_ts")


# ---- reference SQL (DuckDB) -------------------------------------------------------

_ORDER = ", ".join(f"nullif({c}, 'nan'::DOUBLE) NULLS LAST" for c in VALUES)

BACKTEST_KLINES_SQL = f"""
WITH f AS (SELECT trade_type, symbol, ts_event AS funding_ts, min(funding_rate) AS funding_rate FROM ({SILVER_FUNDING_SQL})
           WHERE funding_rate IS NOT NULL AND ts_event IS NOT NULL GROUP BY ALL),
b AS (SELECT *, row_number() OVER (PARTITION BY trade_type, symbol, interval, ts_event ORDER BY ingested_at,
        CASE source WHEN 'archive' THEN 0 WHEN 'api_filled' THEN 1 WHEN 'ws_stream' THEN 2 ELSE 3 END, {_ORDER}) AS rn
      FROM kline_store),
a AS (SELECT *, ts_event + TRY_CAST(regexp_extract(interval, '^([0-9]+)[mhdw]$', 1) AS BIGINT) * 1000000
        * CASE right(interval, 1) WHEN 'm' THEN 60 WHEN 'h' THEN 3600 WHEN 'd' THEN 86400 WHEN 'w' THEN 604800 END
        AS available_at FROM b WHERE rn = 1)
SELECT a.trade_type, a.symbol, interval, ts_event, available_at, open, high, low, close, volume, funding_rate, funding_ts
FROM a ASOF LEFT JOIN f ON a.trade_type = f.trade_type AND a.symbol = f.symbol AND a.available_at >= f.funding_ts
"""
