"""Loads, stream restarts, exports and lineage: properties on small inputs and round trips."""

import hashlib
import os
import shutil
import tempfile
import zipfile

import pytest

from barlake.operators import lineage
from barlake.plans import  sink
from barlake.sources.tables import read_table


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-")


def multiset_equal(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_load_twice_equals_load_once_and_keeps_other_series(spark, sf001, scratch):
    lake = sink.LakePaths(scratch)
    stored = read_table(spark, sf001, "kline_store")
    sink.load_into_table(spark, stored, lake.table("klines"), sink.KLINES)
    incoming = sink.klines_incoming(read_table(spark, sf001, "kline_lines"))
    first = sink.load(spark, incoming, lake, "klines").cache()
    n1 = first.count()
    second = sink.load(spark, incoming, lake, "klines")
    assert second.count() == n1 and multiset_equal(first, second)
    touched = incoming.select(*sink.KLINES.slice_cols).distinct()
    untouched_before = stored.join(touched, list(sink.KLINES.slice_cols), "left_anti")
    untouched_after = second.join(touched, list(sink.KLINES.slice_cols), "left_anti")
    assert multiset_equal(untouched_before, untouched_after)
    events = spark.read.parquet(lake.table("lineage"))
    assert events.where("event_type = 'sunk'").count() == 2 * incoming.select("trade_type", "symbol").distinct().count()
    assert events.select("seq").distinct().count() == events.count()


def test_raw_and_aggregate_trades_share_a_table_without_replacing_each_other(spark, sf001, scratch):
    lake = sink.LakePaths(scratch)
    agg = sink.agg_trades_incoming(read_table(spark, sf001, "agg_trade_lines"))
    raw = sink.raw_trades_incoming(read_table(spark, sf001, "trade_lines"))
    sink.load(spark, agg, lake, "aggTrades")
    table = sink.load(spark, raw, lake, "trades")
    assert table.where("rtype = 'agg'").count() == agg.count()
    assert table.where("rtype = 'trade' OR rtype IS NULL").count() == raw.count()


def test_lineage_latest_prefers_instant_then_first_recorded(spark):
    rows = [
        (1, "arcex_spot", "A", None, "sunk", "2025-03-01T00:00:00+00:00", "", "{}"),
        (2, "arcex_spot", "A", None, "loaded", "2025-03-01T01:00:00+01:00", "", "{}"),   # same instant, later seq
        (3, "arcex_spot", "A", None, "parsed", "2025-02-28T23:59:59.999999+00:00", "", "{}"),
        (4, "arcex_um", "A", None, "sunk", "2025-03-02T00:00:00Z", "", '{"rows": 3, "ok": true}'),
    ]
    log = spark.createDataFrame(rows, ", ".join(f"{c} {'bigint' if c == 'seq' else 'string'}"
                                                for c in lineage.LINEAGE_COLUMNS))
    got = {(r.source, r.symbol): r.seq for r in lineage.lineage_latest(log).collect()}
    assert got == {("arcex_spot", "A"): 1, ("arcex_um", "A"): 4}
    flat = lineage.lineage_flat(log)
    assert flat.columns == ["source", "symbol", "date", "event_type", "timestamp", "message", "ok", "rows"]
    assert {r.rows for r in flat.collect()} == {"", "3"}
    stats = {(r.dimension, r.value): r.events for r in lineage.lineage_stats(log).collect()}
    assert stats[("total", "")] == 4 and stats[("symbols", "")] == 1 and stats[("source", "arcex_spot")] == 3


def test_a_file_given_twice_loads_its_lines_once(spark, scratch):
    """A made-up trade file with two equal trades on different lines."""
    path = f"{scratch}/data/spot/daily/trades/A/A-trades-2025-03-01.zip"
    os.makedirs(os.path.dirname(path))
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("a.csv", "1,2.5,1,2.5,1740787200000,true,true\r\n" * 2)
    for paths in ([path], [path, path]):
        files = spark.createDataFrame([(p,) for p in paths], "path string")
        lake = sink.LakePaths(f"{scratch}/lake{len(paths)}")
        assert sink.load_files(spark, files, lake, "trades").count() == 2
