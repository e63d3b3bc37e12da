"""Results that fall due while messages keep landing, with stops in between."""

import datetime as dt
import tempfile

import pytest

from barlake.streaming import due, ingest

START = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


@pytest.fixture()
def landed(spark):
    root = tempfile.mkdtemp(prefix="run-")

    def land(*updates):
        """Made-up minute updates: (minute, seconds after START at which it came, final)."""
        rows = [(i, START + dt.timedelta(seconds=at), f'{{"k": {{"s": "A", "i": "1m", "t": {int(START.timestamp() * 1000) + 60_000 * minute}, '
                 f'"o": "{minute}", "c": "{minute}", "h": "{minute}", "l": "{minute}", "v": "1", "n": 2, "x": {str(final).lower()}}}}}')
                for i, (minute, at, final) in enumerate(updates)]
        spark.createDataFrame(rows, "msg_id bigint, received_at timestamp, value string").write.mode("append").parquet(root + "/ws_messages.parquet")
        return ingest.message_stream(spark, root)

    return land


def test_bars_are_emitted_once_and_late_minutes_counted(spark, landed):
    folder = tempfile.mkdtemp(prefix="run-")
    log = []
    for updates in ([(0, 60, True), (1, 120, True), (1, 121, True)], [(2, 1019, True), (20, 1260, True)], [(3, 1300, True), (0, 1301, True)],
                    [(40, 9000, False)]):
        messages = landed(*updates)
        due.run_due_stream(messages, due.QUARTERS, folder).awaitTermination()
        layout = spark.createDataFrame([], messages.schema)
        log.append(sorted((r.batch, r.ts_event, r.minutes) for r in due.emitted(spark, due.QUARTERS, folder, layout).collect()))
    first = int(START.timestamp()) * 1_000_000
    assert log == [[], [(1, first, 3)], [(1, first, 3)], [(1, first, 3), (3, first + 900_000_000, 1)]]
    got = sorted((r.ts_event, r.open, r.close, r.volume, r.minutes, r.late_minutes) for r in due.rolled_up(spark, folder, layout).collect())
    assert got == [(first, 0.0, 2.0, 3.0, 3, 1), (first + 900_000_000, 20.0, 20.0, 1.0, 1, 0)]
    late = due.late_minutes(due.kept_rows(spark, due.QUARTERS, folder, layout)).collect()
    assert [r.close for r in late] == [3.0]


def test_a_missing_bar_gives_one_alert_that_its_arrival_closes(spark, landed):
    folder = tempfile.mkdtemp(prefix="run-")
    seen = []
    for updates in ([(0, 60, True)], [(9, 590, False)], [(1, 600, True)], [(9, 605, True), (2, 610, True)]):
        messages = landed(*updates)
        due.run_due_stream(messages, due.ALERTS, folder).awaitTermination()
        layout = spark.createDataFrame([], messages.schema)
        found = due.alerts(spark, folder, layout).collect()
        seen.append(sorted(((r.open_time // 1000 - int(START.timestamp())) // 60, r.closed_at is not None) for r in found))
    assert seen == [[], [(1, False)], [(1, True), (2, False)], [(1, True), (2, True), (3, False)]]
