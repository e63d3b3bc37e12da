"""Write-side steps: gated loads, verify runs, dimension refresh and gap filling."""

import os
import tempfile

from barlake.operators import contracts
from barlake.plans import dims, sink, verify
from barlake.sources.tables import read_table


def test_gated_load_loads_only_accepted_lines(spark, sf001):
    lake = sink.LakePaths(tempfile.mkdtemp(prefix="run-"))
    lines = read_table(spark, sf001, "kline_lines")
    verdicts = sink.gated_kline_load(spark, lines, lake)
    accepted = verdicts.where("status = 'accepted'").count()
    quarantined = spark.read.parquet(lake.table("quarantine"))
    assert quarantined.count() == verdicts.where("status = 'quarantined'").count() > 0
    assert quarantined.where("reasons = ''").count() == 0
    assert spark.read.parquet(lake.table("klines")).count() == accepted
    assert contracts.kline_contract_gate(lines).count() == verdicts.count()


def test_verify_run_writes_ledger_and_quarantine(spark, sf001):
    base = tempfile.mkdtemp(prefix="run-")
    local = read_table(spark, sf001, "local_files")
    counts = {r.status: r.files for r in verify.run_counts(
        verify.verify_run(spark, local, base + "/ledger", base + "/quarantine")).collect()}
    ledger = spark.read.parquet(base + "/ledger")
    assert ledger.count() == counts.get("passed", 0) + counts.get("skipped", 0)
    q = spark.read.parquet(base + "/quarantine")
    assert q.count() == 2 * counts.get("failed", 0) + counts.get("orphan_checksum", 0)
    assert local.count() == read_table(spark, sf001, "local_files").count()


def test_refresh_replaces_only_the_markets_it_brings(spark, sf001):
    base = tempfile.mkdtemp(prefix="run-")
    info = read_table(spark, sf001, "exchange_info")
    dims.refresh_dimensions(spark, info.where("trade_type = 'spot'"), base + "/symbols", base + "/venues")
    dims.refresh_dimensions(spark, info.where("trade_type = 'um'"), base + "/symbols", base + "/venues")
    stored = dims.read_symbols(spark, base + "/symbols")
    assert {r.trade_type for r in stored.select("trade_type").distinct().collect()} == {"spot", "um"}
    venues = {r.trade_type: r.symbol_count for r in spark.read.parquet(base + "/venues").collect()}
    assert venues["um"] == stored.where("trade_type = 'um'").count()


def test_lineage_export_writes_json_lines_and_csv(spark, sf001):
    import csv
    import glob
    import json

    from barlake.operators import lineage

    base = tempfile.mkdtemp(prefix="run-")
    log = read_table(spark, sf001, "lineage_log")
    lineage.lineage_export(log, base + "/jsonl", "jsonl")
    lineage.lineage_export(log, base + "/csv", "csv")
    assert spark.read.json(base + "/jsonl").count() == log.count()
    lineage.lineage_export(log, base + "/json", "json")
    events = [e for f in glob.glob(base + "/json/*.json") for e in json.load(open(f))]
    assert sorted(e["seq"] for e in events) == sorted(r.seq for r in log.select("seq").collect())
    keys = lineage.metadata_keys(log)
    header = next(csv.reader(open(sorted(glob.glob(base + "/csv/part-*.csv"))[0])))
    assert header == ["source", "symbol", "date", "event_type", "timestamp", "message"] + keys
    assert keys == sorted(keys)


def test_health_exit_status_is_two_when_any_series_is_unhealthy(spark):
    from barlake.operators.health import health_exit_status

    ok = spark.createDataFrame([("A", True), ("B", True)], "symbol string, healthy boolean")
    bad = spark.createDataFrame([("A", True), ("B", False)], "symbol string, healthy boolean")
    assert health_exit_status(ok) == 0 and health_exit_status(bad) == 2
