"""Plan shape: filters and projections reach the Parquet scan, and Python runs
only where zips are opened."""

import re

import pytest

from barlake import jobs

PYTHON_NODES = r"MapInArrow|ArrowEvalPython|BatchEvalPython|FlatMapGroupsInPandas|MapInPandas|PythonUDF"


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_interval_filter_is_pushed_to_the_scan(spark, sf001):
    plan = physical(jobs.daily_ohlcv(spark, sf001))
    assert "PushedFilters: [IsNotNull(interval), EqualTo(interval,1h)]" in plan


def test_checksum_reads_only_path_and_content(spark, sf001):
    plan = physical(jobs.checksum_verify(spark, sf001))
    assert all("ReadSchema: struct<path:string,content:binary>" in line
               for line in plan.splitlines() if "FileScan parquet" in line)


@pytest.mark.parametrize("name", ["daily_ohlcv", "trades_to_bars", "silver_agg_trades", "anomaly_report",
                                  "contract_rule_check", "kline_contract_gate", "gap_fill", "archive_verify",
                                  "lineage_latest", "kline_stream_decode", "listing_decode"])
def test_no_python_stage(spark, sf001, name):
    assert not re.search(PYTHON_NODES, physical(getattr(jobs, name)(spark, sf001)))
