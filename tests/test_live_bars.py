"""Live bars in small batches, merges that are interrupted, and the handover to the archive."""

import os
import tempfile

import pytest

from barlake.plans.sink import LakePaths
from barlake.streaming import handover, ingest

LINE = "file_key string, line_no bigint, open_time string, open string, high string, low string, close string, volume string, " \
       "quote_volume string, count string, taker_buy_volume string, taker_buy_quote_volume string"
PATH = "data/{}/daily/klines/AUSDT/1m/AUSDT-1m-2025-03-01.zip"
START = 1_740_787_200_000


def message(i, minute, trades, close):
    """A made-up update of a minute bar."""
    return i, f'{{"k": {{"s": "AUSDT", "i": "1m", "t": {START + 60_000 * minute}, "c": "{close}", "n": {trades}}}}}'


@pytest.fixture()
def landed(spark):
    root = tempfile.mkdtemp(prefix="run-")

    def land(*rows):
        spark.createDataFrame(rows, "msg_id bigint, value string").coalesce(1).write.mode("append").parquet(root + "/ws_messages.parquet")
        return ingest.message_stream(spark, root, max_files_per_trigger=1)

    return land


def slots(table):
    return sum(d.startswith("slot=") for _, dirs, _ in os.walk(table) for d in dirs)


def test_batches_are_merged_and_a_stop_during_a_merge_loses_nothing(spark, landed, monkeypatch):
    monkeypatch.setattr(ingest, "MERGE_EVERY", 2)
    lake = LakePaths(tempfile.mkdtemp(prefix="run-"))
    winners, merges = ingest._winners, []

    def interrupted(rows, spec):
        merges.append(1)
        if len(merges) in (4, 9, 15):
            raise RuntimeError("stopped")
        return winners(rows, spec)

    want = {}
    for i in range(17):
        minute, trades = i % 5, (i * 7) % 11
        want[minute] = max(want.get(minute, (-1, 0, 0)), (trades, i, float(i)))
        stream = landed(message(i, minute, trades, i))
        monkeypatch.setattr(ingest, "_winners", interrupted)
        for _ in range(3):
            try:
                handover.run_live_bars(stream, lake).awaitTermination()
                break
            except Exception as error:
                assert "stopped" in str(error)
        monkeypatch.setattr(ingest, "_winners", winners)
    got = handover.current_bars(spark.createDataFrame([], "msg_id bigint, value string"), lake).collect()
    assert {(r.ts_event // 1000 - START) // 60_000: r.close for r in got} == {m: w[2] for m, w in want.items()} and len(got) == 5
    assert len(merges) > 15 and slots(lake.table(handover.LIVE)) <= 2 * 5


def archive(spark, market, *bars):
    rows = [(PATH.format(market), n, str(START + 60_000 * m), "1", "1", "1", close, "1", "1", "1", "1", "1") for n, m, close in bars]
    return spark.createDataFrame(rows, LINE)


def test_archive_bars_win_in_any_order(spark, landed, monkeypatch):
    monkeypatch.setattr(ingest, "MERGE_EVERY", 2)
    for stream_first in (True, False):
        lake = LakePaths(tempfile.mkdtemp(prefix="run-"))
        steps = [lambda: handover.run_live_bars(landed(message(1, 0, 5, 10), message(2, 1, 5, 11)), lake).awaitTermination(),
                 lambda: handover.load_archive_bars(archive(spark, "spot", (1, 0, "n/a"), (2, 0, "7"), (3, 2, "8")), lake)]
        for step in steps if stream_first else steps[::-1]:
            step()
        handover.run_live_bars(landed(message(3, 0, 50, 12), message(4, 3, 1, 13)), lake).awaitTermination()
        for _ in range(2):
            handover.load_archive_bars(archive(spark, "futures/um", (9, 2, "6")), lake)
        got = handover.current_bars(spark.createDataFrame([], "msg_id bigint, value string"), lake).collect()
        assert sorted(((r.ts_event // 1000 - START) // 60_000, r.source, r.close) for r in got) == [
            (0, "archive", None), (1, "ws_stream", 11.0), (2, "archive", 6.0), (3, "ws_stream", 13.0)]
