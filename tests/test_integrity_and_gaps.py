"""Mirror planning, verification and gaps on small hand-made file lists."""

import datetime as dt
import hashlib
from barlake.operators import bars, integrity

REMOTE_DDL = "key string, size long, last_modified timestamp"
LOCAL_DDL = "path string, size long, mtime timestamp, content binary"
Z = "data/spot/daily/klines/BTCUSDT/1h/BTCUSDT-1h-2025-04-20.zip"


def ts(seconds: int) -> dt.datetime:
    return dt.datetime(2025, 4, 21, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=seconds)


def test_download_plan_new_updated_skipped(spark):
    keys = [Z, Z.replace("04-20", "04-21"), Z.replace("04-20", "04-22"), Z.replace("04-20", "03-01")]
    remote = spark.createDataFrame([(k, 10, ts(0)) for k in keys], REMOTE_DDL)
    local = spark.createDataFrame([
        (keys[1], 10, ts(-100), b""),   # older local copy
        (keys[2], 10, ts(100), b""),    # newer local copy
    ], LOCAL_DDL)
    got = {r.key: r.action for r in integrity.archive_download_plan(remote, local).collect()}
    assert got == {keys[0]: "new", keys[1]: "updated", keys[2]: "skipped", keys[3]: "skipped"}


def sidecar(data: bytes, name: str, upper: bool = False) -> bytes:
    h = hashlib.sha256(data).hexdigest()
    return f"{h.upper() if upper else h}  {name}\n".encode()


def test_verify_statuses_and_markers(spark):
    good, bad = b"zip bytes", b"other bytes"
    zips = [Z.replace("04-20", f"04-{d}") for d in (10, 11, 12, 13, 14, 15)]
    rows = []
    for z in zips[:5]:
        rows.append((z, 9, ts(0), good if z != zips[4] else bad))
        rows.append((z + ".CHECKSUM", 90, ts(0), sidecar(good, z.rsplit("/", 1)[1])))
    base = int(ts(0).timestamp())
    rows.append((f"{zips[0]}.{base + 10}.verified", 0, ts(0), b""))    # newer marker: skipped
    rows.append((f"{zips[1]}.{base - 10}.verified", 0, ts(0), b""))    # older marker: checked
    rows.append((f"{zips[2]}.verified", 0, ts(0), b""))                # marker without a time never counts
    rows.append((zips[5] + ".CHECKSUM", 90, ts(0), sidecar(good, "x")))  # sidecar alone
    rows.append((Z.replace("04-20", "04-16"), 9, ts(0), good))           # zip alone
    local = spark.createDataFrame(rows, LOCAL_DDL)
    got = {r.path: (r.status, r.detail, r.verified_at_s) for r in integrity.archive_verify(local).collect()}
    assert got[zips[0]] == ("skipped", None, base + 10)
    assert got[zips[1]] == ("passed", "", 1746057600)
    assert got[zips[2]][0] == "passed" and got[zips[3]][0] == "passed"
    assert got[zips[4]] == ("failed", "checksum mismatch", None)
    assert got[zips[5] + ".CHECKSUM"][0] == "orphan_checksum"
    assert got[Z.replace("04-20", "04-16")][0] == "orphan_zip"
    ledger = {r.path: r.verified_at_s for r in integrity.verify_ledger(local, spark.createDataFrame([], REMOTE_DDL))
              .collect()}
    assert set(ledger) == set(zips[:4])
    quarantine = {r.path for r in integrity.quarantine_list(integrity.archive_verify(local)).collect()}
    assert quarantine == {zips[4], zips[4] + ".CHECKSUM", zips[5] + ".CHECKSUM"}


def test_upper_case_digest_fails(spark):
    data = b"abc"
    local = spark.createDataFrame([(Z, 3, ts(0), data), (Z + ".CHECKSUM", 90, ts(0), sidecar(data, "n", upper=True))],
                                  LOCAL_DDL)
    r = integrity.checksum_verify(local).first()
    assert not r.passed and r.detail == "checksum mismatch" and r.actual == hashlib.sha256(data).hexdigest()


def test_hourly_bars_two_hours_apart_give_one_gap_of_one(spark):
    df = spark.createDataFrame([("spot", "A", "1h", 0), ("spot", "A", "1h", 7_200_000_000),
                                ("spot", "A", "1h", 7_200_000_000)],
                               "trade_type string, symbol string, interval string, ts_event long")
    r = bars.bar_gaps(df).collect()
    assert [(x.start_ts, x.end_ts, x.gap_size) for x in r] == [(3_600_000_000, 7_200_000_000, 1)]


def to_ms(d: dt.date) -> int:
    return int(dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc).timestamp() * 1000)


def test_month_bars_follow_the_calendar(spark):
    def us(y, m):
        return int(dt.datetime(y, m, 1, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)

    rows = [("spot", "A", "1mo", us(2025, 1)), ("spot", "A", "1mo", us(2025, 2)), ("spot", "A", "1mo", us(2025, 5))]
    df = spark.createDataFrame(rows, "trade_type string, symbol string, interval string, ts_event long")
    got = [(r.start_ts, r.end_ts, r.gap_size) for r in bars.bar_gaps(df).collect()]
    assert got == [(us(2025, 3), us(2025, 5), 2)]
