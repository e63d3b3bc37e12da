"""Jobs on small hand-made tables with the rows they must give."""

import io
import os
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F

from barlake.operators import backtest, bar_diff, lineage, table_contract, trade_health
from barlake.operators.dedup import silver_union
from barlake.operators.normalize import KLINE_TABLE_DDL
from barlake.plans import sink, verify
from barlake.session import work_dir
from barlake.sources.filesystem import resolve
from barlake.sources.tables import read_table
from barlake.streaming import ingest

DAY_MS = 86_400_000
MARCH_1 = 1_740_787_200_000
BAR_PATH = "data/spot/daily/klines/AUSDT/1d/AUSDT-1d-2025-03-{:02d}.zip"
PAGE_DDL = ("page_id bigint, venue string, trade_type string, symbol string, data_type string, interval string, "
            "start_ms bigint, end_ms bigint, http_status int, body string")


def bar_page(spark, *days, page_id=1):
    """A saved page with one made-up daily bar per day of March 2025."""
    bars = ",".join(f'[{MARCH_1 + (d - 1) * DAY_MS},"1","2","0.5","1.5","10",0,"15",3,"5","7","0"]' for d in days)
    return spark.createDataFrame([(page_id, "main", "spot", "AUSDT", "klines", "1d", 0, 0, 200, f"[{bars}]")], PAGE_DDL)


def files(spark, *days):
    return spark.createDataFrame([(BAR_PATH.format(d),) for d in days], "path string")


def bars(spark, *rows):
    """Bars of one series from (ts_event in days of March, source, ingested_at, close)."""
    made = [(None if d is None else (MARCH_1 + (d - 1) * DAY_MS) * 1000, s, i, c) for d, s, i, c in rows]
    df = spark.createDataFrame(made, "ts_event bigint, source string, ingested_at bigint, close double")
    columns = dict(f.split() for f in KLINE_TABLE_DDL.split(", "))
    fixed = {"trade_type": "um", "symbol": "AUSDT", "interval": "1d", "data_type": "klines", "exchange": "arcex-futures"}
    day = F.to_date(F.timestamp_micros("ts_event"))
    return df.select(*[F.col(c) if c in df.columns else (day if c == "ts_date" else F.lit(fixed.get(c))).cast(t).alias(c)
                       for c, t in columns.items()])


def damaged_zip(folder: str, lines: int = 20_000) -> str:
    """A zip of made-up bar lines with one flipped byte near its end."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        zf.writestr("x.csv", "".join(f"{MARCH_1 + i * 60_000},{i},2,0.5,1.5,{i * 7},0,15,3,5,7,0\r\n" for i in range(lines)))
    data = bytearray(buf.getvalue())
    data[int(len(data) * 0.97)] ^= 0xFF
    path = os.path.join(folder, BAR_PATH.format(1))
    os.makedirs(os.path.dirname(path))
    with open(path, "wb") as f:
        f.write(data)
    return path


def test_reloading_odd_raw_trades_changes_nothing(spark, odd):
    lake = sink.LakePaths(tempfile.mkdtemp(prefix="run-"))
    incoming = sink.raw_trades_incoming(read_table(spark, odd, "trade_lines"))
    counts = [sink.load(spark, incoming, lake, "trades").count() for _ in range(3)]
    assert counts == [incoming.count()] * 3


def test_load_reads_only_the_partitions_it_touches(spark):
    incoming = bars(spark, (1, "archive", 1, 5.0), (None, "archive", 1, 5.0))
    wanted = sink.touched_partitions(incoming, sink.KLINES.partition_cols)
    root = tempfile.mkdtemp(prefix="run-") + "/t"
    sink.load_into_table(spark, bars(spark, (1, "archive", 1, 1.0), (2, "archive", 1, 1.0), (None, "archive", 1, 1.0)), root,
                         sink.KLINES)
    stored = sink.read_stored(spark, root, sink.KLINES).where(wanted)
    plan = stored._jdf.queryExecution().executedPlan().toString()
    assert "ts_date" in plan.split("PartitionFilters: ")[1].split("PushedFilters")[0]
    assert stored.count() == 2


def test_export_keeps_metadata_keys_named_like_fixed_columns(spark):
    log = spark.createDataFrame([("s", "A", None, "sunk", "t", "", '{"symbol": "B", "rows": 2}')],
                                "source string, symbol string, date string, event_type string, timestamp string, "
                                "message string, metadata string")
    row, = lineage.lineage_flat(log).collect()
    assert (row.symbol, row.metadata_symbol, row.rows) == ("A", "B", "2")
    with pytest.raises(ValueError):
        lineage.metadata_keys(log, most=1)


def test_stream_keeps_bars_without_a_time_and_survives_a_bad_message(spark):
    """Made-up messages: one bar without a readable time each batch, and a time too large for microseconds."""
    root = tempfile.mkdtemp(prefix="run-")
    for i, (symbol, t) in enumerate([("A", '"?"'), ("B", '"?"'), ("C", "9223372036854775807"), ("A", "1740787200000")]):
        value = f'{{"k": {{"s": "{symbol}", "i": "1m", "t": {t}, "c": "{i}", "n": 1}}}}'
        spark.createDataFrame([(i, value)], "msg_id bigint, value string").write.mode("append").parquet(
            root + "/ws_messages.parquet")
        got = ingest.kline_stream_ingest(spark, root, root + "/table", root + "/checkpoint")
    assert sorted((r.symbol, r.ts_event or 0, r.close) for r in got.collect()) == [
        ("A", 0, 0.0), ("A", 1740787200000000, 3.0), ("B", 0, 1.0), ("C", 0, 2.0)]


def test_second_verify_run_hashes_only_what_changed(spark):
    """Files with made-up contents; 'a' stays, 'b' is new in the second run, 'c' failed in the first."""
    import hashlib

    def both(name, at, good=True):
        digest = hashlib.sha256(name.encode()).hexdigest() if good else "0"
        return [(f"{name}.zip", at, name.encode()), (f"{name}.zip.CHECKSUM", at, f"{digest}  {name}".encode())]

    local = spark.createDataFrame(both("a", 100) + both("b", 300) + both("c", 100, good=False), "path string, s bigint, content binary")
    local = local.select("path", F.timestamp_seconds("s").alias("mtime"), "content")
    got = verify.verify_twice(spark, local, 200, 400, tempfile.mkdtemp(prefix="run-"))
    assert sorted(tuple(r) for r in got.collect()) == [
        ("a.zip", "passed", "skipped", None, 200), ("b.zip", None, "passed", "", 400),
        ("c.zip", "failed", "failed", "checksum mismatch", None)]


def test_backtest_bars_show_first_values_and_only_known_funding(spark):
    stored = bars(spark, (1, "api_filled", 1, 5.0), (1, "archive", 1, 4.0), (1, "archive", 2, 9.0), (3, "archive", 1, 6.0))
    day = MARCH_1 * 1000
    funding = spark.createDataFrame(
        [("um", "AUSDT", day + DAY_MS * 1000, 0.2), ("um", "AUSDT", day + DAY_MS * 1000, 0.1),
         ("um", "AUSDT", day + DAY_MS * 1000 + 1, 0.3)],
        "trade_type string, symbol string, ts_event bigint, funding_rate double")
    got = backtest.backtest_klines(stored, funding).orderBy("ts_event").collect()
    assert [(r.close, r.funding_rate, r.funding_ts) for r in got] == [
        (4.0, 0.1, day + DAY_MS * 1000), (6.0, 0.3, day + DAY_MS * 1000 + 1)]


def test_stream_and_archive_bars_are_compared_within_a_tolerance(spark):
    def message(i, t, close):
        return i, f'{{"k": {{"s": "AUSDT", "i": "1m", "t": {t}, "c": "{close}", "v": "1", "x": true}}}}'

    messages = spark.createDataFrame([message(1, 60_000, 100), message(2, 120_000, 100), message(3, 180_000, 1)],
                                     "msg_id bigint, value string")
    path = "data/spot/daily/klines/AUSDT/1m/AUSDT-1m-1970-01-01.zip"
    lines = spark.createDataFrame([(path, 1, "60000", "100.05", "1"), (path, 2, "120000", "101", "1"), (path, 3, "240000", "1", "1")],
                                  "file_key string, line_no bigint, open_time string, close string, volume string")
    lines = lines.withColumns({c: F.lit(None).cast("string") for c in ("open", "high", "low")})
    got = bar_diff.stream_archive_bar_diff(messages, lines).orderBy("ts_event").collect()
    assert [(r.ts_event, r.status, r.fields) for r in got] == [
        (120_000_000, "differs", "close"), (180_000_000, "stream_only", ""), (240_000_000, "archive_only", "")]


def test_table_contract_counts_violations(spark):
    contract = table_contract.TableContract("t", {"id": "integer", "price": "decimal", "gone": "text"}, ("id",),
                                            rules={"positive": ("price", ">", 0)})
    rows = spark.createDataFrame([("1", "2.5"), ("1", "-1"), ("x", None)], "id string, price string")
    got = {(r.subject, r.reason): r.violations for r in table_contract.check_table(rows, contract).collect()}
    assert got == {("id", "type"): 1, ("price", "null"): 1, ("gone", "absent_column"): 1, ("gone", "absent_value"): 3,
                   ("positive", "rule"): 2, ("id", "duplicate_key"): 2}
    for columns, key in (({}, ("id",)), ({"id": "text"}, ()), ({"id": "text"}, ("other",))):
        with pytest.raises(ValueError):
            table_contract.TableContract("t", columns, key)


def test_trade_series_anomalies(spark):
    rows = bars(spark, (1, "archive", 1, 1.0), (1, "archive", 1, 2.0), (4, "archive", 1, 1.0), (None, "archive", 1, 1.0))
    row, = trade_health.series_anomalies(rows).collect()
    assert (row.row_count, row.missing_days, row.duplicate_timestamps, row.is_clean) == (4, 2, 1, False)
    assert (row.null_prices, row.zero_volumes, row.price_outliers) == (12, 4, 0)  # only the close is there
    wild = bars(spark, *[(d, "archive", 1, 1.0 + d % 2) for d in range(1, 25)], (25, "archive", 1, 900.0))
    assert trade_health.series_anomalies(wild.drop("open", "high", "low", "volume")).first().asDict() == {
        "data_type": "klines", "trade_type": "um", "symbol": "AUSDT", "row_count": 25, "missing_days": 0, "null_prices": 0,
        "zero_volumes": 0, "duplicate_timestamps": 0, "price_outliers": 1, "is_clean": False}


def test_union_prefers_archive_rows(spark):
    rows = bars(spark, (1, "ws_stream", 9, 1.0), (1, "archive", 1, 2.0), (1, "api_filled", 5, 3.0))
    assert [r.close for r in silver_union(rows).collect()] == [2.0]


def test_unknown_scheme_does_not_become_a_local_folder(spark):
    with pytest.raises(Exception):
        resolve("nosuch://store/folder/file")
    assert work_dir(spark)


def test_symbol_labels_are_counted_and_matches_sorted(spark):
    from barlake.operators.symbols import bucket_counts, list_symbols_filtered, matched_symbols

    body = "".join(f"<CommonPrefixes><Prefix>data/spot/daily/klines/{s}/</Prefix></CommonPrefixes>" for s in (
        "ETHUSDT", "BTCUSDT", "BTCUPUSDT", "??"))
    pages = spark.createDataFrame([(1, "data/spot/daily/klines/", f"<ListBucketResult>{body}</ListBucketResult>")],
                                  "page_id bigint, prefix string, body string")
    labeled = list_symbols_filtered(pages)
    assert [tuple(r) for r in bucket_counts(labeled).collect()] == [("filtered_out", 1), ("matched", 2), ("unmatched", 1)]
    assert [r.symbol for r in matched_symbols(labeled).collect()] == ["BTCUSDT", "ETHUSDT"]


def test_reports_give_an_exit_status(spark, sf001, capsys):
    from barlake.__main__ import main

    assert main(["health", sf001], spark) == 2 and main(["symbols", sf001], spark) == 0
    assert "matched" in capsys.readouterr().out and main([], spark) == 64
