"""Running medians and row differences against plain Python."""

import statistics
import tempfile

import pytest
from pyspark.sql import functions as F
from barlake.operators.normalize import silver_klines
from barlake.operators.row_diff import BAR, row_diff
from barlake.sources.tables import read_table


def fits(value, values):
    """At least 48 % of the values lie at or below it, and as many at or above."""
    return min(sum(v <= value for v in values), sum(v >= value for v in values)) >= 0.48 * len(values)


def test_row_differences(spark, sf001):
    bars = silver_klines(read_table(spark, sf001, "kline_lines"))
    assert row_diff(bars, bars.repartition(3)).count() == 0
    one = bars.where("close IS NOT NULL").orderBy("file_key", "line_no").limit(1)
    gone = bars.join(one.select("file_key", "line_no"), ["file_key", "line_no"], "left_anti").select(*bars.columns)
    row = tuple(one.select(*BAR).first())
    assert [tuple(r) for r in row_diff(bars, gone).collect()] == [(*row, 1, 0)]
    assert [tuple(r) for r in row_diff(gone, bars.unionByName(one)).collect()] == [(*row, 0, 2)]
    untimed = one.withColumn("ts_event", F.lit(None).cast("bigint"))
    assert row_diff(bars.unionByName(untimed), bars.unionByName(untimed)).count() == 0
    assert [r.left_rows for r in row_diff(bars.unionByName(untimed), bars).collect()] == [1]
