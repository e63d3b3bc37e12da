"""Which rows differ between two tables, without comparing the parts that agree.

Both tables are summed up into a hash per series and day, then per hour within the
days whose hashes differ, and only rows of hours that differ are compared. A sum does
not depend on the order of rows, counts repeated ones, and is made in each task first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions.values import MICROS_PER_HOUR, utc_day_of_micros

SERIES = ("trade_type", "symbol", "interval")
BAR = (*SERIES, "ts_event", "open", "high", "low", "close", "volume", "quote_volume", "trade_count")
BRANCHES = {"_day": utc_day_of_micros, "_hour": lambda ts: F.floor(F.col(ts) / MICROS_PER_HOUR)}


def differing_branches(left: DataFrame, right: DataFrame, key: list[str], columns: tuple[str, ...]) -> DataFrame:
    """The values of ``key`` whose rows are not the same on both sides."""
    hashes = [F.xxhash64(*columns), F.xxhash64(F.lit(1), *columns)]
    both = left.withColumn("_side", F.lit(1)).unionByName(right.withColumn("_side", F.lit(-1)))
    sums = [F.sum(h.cast("decimal(20,0)") * F.col("_side")).alias(f"_sum_{i}") for i, h in enumerate(hashes)]
    found = both.groupBy(*key).agg(F.sum("_side").alias("_rows"), *sums)
    return found.where("_rows <> 0 OR _sum_0 <> 0 OR _sum_1 <> 0").select(*key)


def row_diff(left: DataFrame, right: DataFrame, columns: tuple[str, ...] = BAR, names: tuple[str, str] = ("left_rows", "right_rows")
             ) -> DataFrame:
    """Every distinct row (by ``columns``) that the two sides hold a different number
    of times, with its copies on each. NULL equals NULL."""
    sides = [side.select(*columns).withColumns({name: of("ts_event") for name, of in BRANCHES.items()}) for side in (left, right)]
    key = list(SERIES)
    for branch in BRANCHES:
        key.append(branch)
        found = differing_branches(*sides, key, columns).select(*[F.col(k).alias(f"_of_{k}") for k in key])
        same = [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in key]
        sides = [side.join(found, same, "left_semi") for side in sides]
    counted = [side.select(*columns, F.lit(int(i == 0)).alias(names[0]), F.lit(int(i == 1)).alias(names[1])) for i, side in enumerate(sides)]
    return counted[0].unionByName(counted[1]).groupBy(*columns).agg(*[F.sum(n).alias(n) for n in names]).where(
        F.col(names[0]) != F.col(names[1]))
