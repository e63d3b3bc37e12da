"""Tables for models and backtests that never look ahead."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions import sqltext as sq
from barlake.functions.archive import interval_micros
from barlake.functions.values import usable
from barlake.operators.backtest import BACKTEST_KLINES_SQL, backtest_klines
from barlake.operators.dedup import BAR_KEY, SILVER_UNION_SQL, silver_union
from barlake.functions.symbols import market_fields
from barlake.operators.symbols import SYMBOL_FILTER_SQL, filter_bucket, matched_symbols

UNIVERSE_DAYS = 7


def bar_features(bars: DataFrame, funding: DataFrame) -> DataFrame:
    """Returns, volatility, relative volume and funding per bar, as known at its end.

    Earlier bars are found by time, not by row: positions are counted in interval
    lengths, so a missing bar shortens a window instead of stretching it."""
    known = backtest_klines(bars, funding).withColumn("_at", F.col("ts_event") / interval_micros("interval"))
    close = F.when(usable("close") & (F.col("close") > 0), F.col("close"))
    known = known.withColumns({"_close": close, "_volume": F.when(usable("volume"), F.col("volume"))})

    def over(value: str, first: int, last: int) -> Column:
        # The margin is for times that are no multiples of the interval, whose positions are rounded.
        return F.expr(f"{value} OVER (PARTITION BY trade_type, symbol, interval ORDER BY _at "
                      f"RANGE BETWEEN {first + 1e-6}D PRECEDING AND {last - 1e-6}D PRECEDING)" if last else
                      f"{value} OVER (PARTITION BY trade_type, symbol, interval ORDER BY _at "
                      f"RANGE BETWEEN {first + 1e-6}D PRECEDING AND CURRENT ROW)")

    timed = F.col("_at").isNotNull()
    known = known.withColumns({f"return_{n}": F.when(timed, F.col("_close") / over("max(_close)", n, n) - 1) for n in (1, 24)})
    mean = over("avg(_volume)", 23, 0)
    return known.select(
        *BAR_KEY, "available_at", "return_1", "return_24",
        F.when(timed & (over("count(return_1)", 23, 0) > 1), over("stddev_samp(return_1)", 23, 0)).alias("volatility_24"),
        F.when(timed & (mean != 0), F.col("_volume") / mean).alias("volume_ratio"), "funding_rate")


def daily_universe(bars: DataFrame, days: int = UNIVERSE_DAYS) -> DataFrame:
    """Symbols of one quote currency per day, ranked by their turnover on the ``days``
    before it. Delisted symbols stay in for the days when they were traded."""
    names = bars.where(F.col("trade_type").isin("spot", "um")).select("trade_type", "symbol").distinct()
    names = matched_symbols(names.withColumns(market_fields("trade_type", "symbol")).select(
        "trade_type", "symbol", filter_bucket("trade_type").alias("bucket")))
    amount = F.coalesce(F.sum(F.when(usable("quote_volume"), F.col("quote_volume"))), F.lit(0.0))
    traded = (silver_union(bars).join(names, ["trade_type", "symbol"], "left_semi")
              .where("ts_date IS NOT NULL").groupBy("trade_type", "symbol", "ts_date", "interval").agg(amount.alias("amount")))
    shortest = F.min_by("amount", F.struct(F.coalesce(interval_micros("interval"), F.lit(2**62)), "interval"))
    per_day = traded.groupBy("trade_type", "symbol", "ts_date").agg(shortest.alias("amount"))
    later = F.explode(F.sequence(F.date_add("ts_date", 1), F.date_add("ts_date", days)))
    week = per_day.select("trade_type", "symbol", later.alias("ts_date"), "amount").groupBy("trade_type", "ts_date", "symbol").agg(
        F.sum("amount").alias(f"turnover_{days}d"))
    place = Window.partitionBy("trade_type", "ts_date").orderBy(F.desc(f"turnover_{days}d"), "symbol")
    return week.withColumn("rank", F.row_number().over(place))


# ---- reference SQL (DuckDB) -------------------------------------------------------

_SAME = "{0}.trade_type = b.trade_type AND {0}.symbol = b.symbol AND {0}.interval = b.interval"

BAR_FEATURES_SQL = f"""
WITH b AS (SELECT *, {sq.interval_micros('interval')} AS step, CASE WHEN close > 0 AND NOT isnan(close) THEN close END AS c,
             CASE WHEN NOT isnan(volume) THEN volume END AS v FROM ({BACKTEST_KLINES_SQL})),
r AS (SELECT b.*, b.c / p.c - 1 AS return_1, b.c / q.c - 1 AS return_24 FROM b
      LEFT JOIN b p ON {_SAME.format('p')} AND p.ts_event = b.ts_event - b.step
      LEFT JOIN b q ON {_SAME.format('q')} AND q.ts_event = b.ts_event - 24 * b.step),
w AS (SELECT b.trade_type, b.symbol, b.interval, b.ts_event, stddev_samp(o.return_1) AS volatility_24, avg(o.v) AS mean FROM r b
      JOIN r o ON {_SAME.format('o')} AND o.ts_event BETWEEN b.ts_event - 23 * b.step AND b.ts_event GROUP BY ALL)
SELECT b.trade_type, b.symbol, b.interval, b.ts_event, available_at, return_1, return_24, volatility_24,
  CASE WHEN mean <> 0 THEN v / mean END AS volume_ratio, funding_rate
FROM r b LEFT JOIN w ON {_SAME.format('w')} AND w.ts_event = b.ts_event
"""

# Symbols of the store are looked up among those of the archive.
DAILY_UNIVERSE_SQL = f"""
WITH s AS (SELECT trade_type, symbol FROM ({SYMBOL_FILTER_SQL}) WHERE bucket = 'matched' AND trade_type IN ('spot', 'um')),
t AS (SELECT trade_type, symbol, ts_date, {sq.interval_micros('interval')} AS step,
        coalesce(sum(quote_volume) FILTER (WHERE NOT isnan(quote_volume)), 0) AS amount
      FROM ({SILVER_UNION_SQL}) SEMI JOIN s USING (trade_type, symbol) GROUP BY ALL),
d AS (SELECT * FROM t QUALIFY row_number() OVER (PARTITION BY trade_type, symbol, ts_date ORDER BY step) = 1),
u AS (SELECT trade_type, CAST(ts_date + CAST(n AS INTEGER) AS DATE) AS ts_date, symbol, sum(amount) AS turnover_7d
      FROM d, range(1, 8) r(n) GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY trade_type, ts_date ORDER BY turnover_7d DESC, symbol) AS rank FROM u
"""
