"""Trade-level data-quality checks: id continuity and raw against aggregate volume.

Aggregate-trade ids of a symbol are consecutive, so a hole in the ids means
trades were lost even when every day file is present. Ids are paired in two
bounded steps (within fixed id blocks, then across block edges), so a liquid
symbol's ids never have to sit in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.values import MICROS_PER_HOUR
from barlake.operators.normalize import ARCHIVE_AGG_TRADES_CTE, ARCHIVE_RAW_TRADES_CTE, archive_agg_trades, archive_raw_trades

ID_BLOCK = 1 << 20
SERIES = ("trade_type", "symbol")


def trade_id_gaps(trades: DataFrame, block: int = ID_BLOCK) -> DataFrame:
    """Runs of missing ids per (trade_type, symbol): ``start_id`` to ``end_id``
    inclusive and the number ``missing``."""
    ids = trades.where(F.col("trade_id").isNotNull()).select(*SERIES, "trade_id").distinct()
    ids = ids.withColumn("_blk", F.floor(F.col("trade_id") / F.lit(block)).cast("bigint"))
    in_block = Window.partitionBy(*SERIES, "_blk").orderBy("trade_id")
    pairs_in = ids.select(*SERIES, F.lag("trade_id").over(in_block).alias("prev"), "trade_id")
    edges = ids.groupBy(*SERIES, "_blk").agg(F.min("trade_id").alias("_lo"), F.max("trade_id").alias("_hi"))
    across = Window.partitionBy(*SERIES).orderBy("_blk")
    pairs_across = edges.select(*SERIES, F.lag("_hi").over(across).alias("prev"), F.col("_lo").alias("trade_id"))
    pairs = pairs_in.unionByName(pairs_across).where(
        F.col("prev").isNotNull() & (F.col("trade_id") - F.col("prev") > 1))
    return pairs.select(*SERIES, (F.col("prev") + 1).alias("start_id"), (F.col("trade_id") - 1).alias("end_id"),
                        (F.col("trade_id") - F.col("prev") - 1).alias("missing"))


def agg_trade_id_gaps(agg_trade_lines: DataFrame) -> DataFrame:
    return trade_id_gaps(archive_agg_trades(agg_trade_lines, dedup_lines=False))


def raw_vs_agg_trade_volume(agg_trade_lines: DataFrame, trade_lines: DataFrame) -> DataFrame:
    """Per (trade_type, symbol, hour) with raw-trade files: traded volume and
    trade count from raw trades against aggregate trades (each trade id once);
    they agree when both files are complete."""
    def hourly(trades: DataFrame, prefix: str) -> DataFrame:
        t = trades.where(F.col("trade_id").isNotNull() & F.col("ts_event").isNotNull() & F.col("size").isNotNull())
        t = t.select(*SERIES, "trade_id", "ts_event", "size").distinct()
        hour = (F.col("ts_event") - F.pmod("ts_event", F.lit(MICROS_PER_HOUR))).alias("hour")
        return t.groupBy(*SERIES, hour).agg(F.sum("size").alias(f"{prefix}_volume"),
                                            F.count(F.lit(1)).alias(f"{prefix}_trades"))

    raw = hourly(archive_raw_trades(trade_lines, dedup_lines=False), "raw")
    agg = hourly(archive_agg_trades(agg_trade_lines, dedup_lines=False), "agg")
    with_raw = raw.select(*SERIES).distinct()
    agg = agg.join(with_raw, list(SERIES), "left_semi")
    j = raw.join(agg, [*SERIES, "hour"], "full_outer")
    return j.select(
        *SERIES, "hour",
        F.coalesce("raw_volume", F.lit(0.0)).alias("raw_volume"),
        F.coalesce("agg_volume", F.lit(0.0)).alias("agg_volume"),
        F.coalesce("raw_trades", F.lit(0)).cast("bigint").alias("raw_trades"),
        F.coalesce("agg_trades", F.lit(0)).cast("bigint").alias("agg_trades"),
    ).withColumn("volume_diff", F.col("raw_volume") - F.col("agg_volume"))


# ---- reference SQL (DuckDB) -------------------------------------------------------

TRADE_ID_GAPS_SQL = "WITH " + ARCHIVE_AGG_TRADES_CTE + """,
ids AS (SELECT DISTINCT trade_type, symbol, trade_id FROM aggt WHERE trade_id IS NOT NULL),
p AS (SELECT *, lag(trade_id) OVER (PARTITION BY trade_type, symbol ORDER BY trade_id) AS prev FROM ids)
SELECT trade_type, symbol, prev + 1 AS start_id, trade_id - 1 AS end_id, trade_id - prev - 1 AS missing
FROM p WHERE prev IS NOT NULL AND trade_id - prev > 1
"""

RAW_VS_AGG_TRADE_VOLUME_SQL = "WITH " + ARCHIVE_RAW_TRADES_CTE + "," + ARCHIVE_AGG_TRADES_CTE + """,
r AS (SELECT trade_type, symbol, ts_event // 3600000000 * 3600000000 AS hour, sum(size) AS raw_volume,
        count(*) AS raw_trades
      FROM (SELECT DISTINCT trade_type, symbol, trade_id, ts_event, size FROM tr
            WHERE trade_id IS NOT NULL AND ts_event IS NOT NULL AND size IS NOT NULL) GROUP BY ALL),
a AS (SELECT trade_type, symbol, ts_event // 3600000000 * 3600000000 AS hour, sum(size) AS agg_volume,
        count(*) AS agg_trades
      FROM (SELECT DISTINCT trade_type, symbol, trade_id, ts_event, size FROM aggt
            WHERE trade_id IS NOT NULL AND ts_event IS NOT NULL AND size IS NOT NULL) GROUP BY ALL),
a2 AS (SELECT * FROM a WHERE (trade_type, symbol) IN (SELECT DISTINCT trade_type, symbol FROM r))
SELECT trade_type, symbol, hour, coalesce(raw_volume, 0.0) AS raw_volume, coalesce(agg_volume, 0.0) AS agg_volume,
  coalesce(raw_trades, 0) AS raw_trades, coalesce(agg_trades, 0) AS agg_trades,
  coalesce(raw_volume, 0.0) - coalesce(agg_volume, 0.0) AS volume_diff
FROM r FULL OUTER JOIN a2 USING (trade_type, symbol, hour)
"""
