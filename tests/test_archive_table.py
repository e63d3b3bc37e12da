"""The archive as a table: filters decide which zips are opened."""

import datetime as dt
import os
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F

from barlake.sources import archive_table


@pytest.fixture(scope="module")
def archive(spark):
    """Zips of made-up lines for two symbols and days; one of them is no zip at all."""
    archive_table.register(spark)
    root = tempfile.mkdtemp(prefix="run-")
    for market, symbol, day in (("spot", "A", 1), ("spot", "A", 2), ("futures/um", "B", 1), ("futures/um", "B", 2)):
        folder = f"{root}/data/{market}/daily/klines/{symbol}/1h"
        os.makedirs(folder, exist_ok=True)
        path = f"{folder}/{symbol}-1h-2025-03-{day:02}.zip"
        if (symbol, day) == ("B", 2):
            with open(path, "wb") as f:
                f.write(b"damaged")
            continue
        with zipfile.ZipFile(path, "w") as zf:
            zf.writestr("x.csv", "open_time,open,high,low,close,volume,c,q,n,t,u,i\r\n" + "".join(
                f"{h}, {h}.5 ,n/a,,1e2,0,0,0,0,0,0,0\r\n" for h in range(9000)))
    return root


def test_rows_and_types(spark, archive):
    df = spark.read.format("bar_archive").load(archive)
    rows = df.where("trade_type = 'spot' AND day = DATE'2025-03-01' AND open_time < 2").orderBy("line_no").collect()
    key = "data/spot/daily/klines/A/1h/A-1h-2025-03-01.zip"
    day = dt.date(2025, 3, 1)
    assert [tuple(r) for r in rows] == [(key, 2, "spot", "A", "1h", day, 0, 0.5, None, None, 100.0, 0.0),
                                       (key, 3, "spot", "A", "1h", day, 1, 1.5, None, None, 100.0, 0.0)]
    assert df.where("symbol IN ('A')").count() == 18_000


def test_only_fitting_zips_are_opened(spark, archive):
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW archive USING bar_archive OPTIONS (path '{archive}')")
    for where, rows in (("symbol = 'A'", 18_000), ("symbol = 'B' AND day = '2025-03-01'", 9000), ("trade_type = 'cm'", 0),
                        ("interval = '1h' AND day IN (DATE'2025-03-01', DATE'2024-01-01')", 18_000)):
        assert spark.sql(f"SELECT count(*) FROM archive WHERE {where}").first()[0] == rows
    with pytest.raises(Exception, match="B-1h-2025-03-02.zip"):
        spark.read.format("bar_archive").load(archive).where(F.col("symbol") == "B").collect()


def test_small_zips_share_a_task(tmp_path):
    folder = tmp_path / "data/spot/daily/klines/A/1h"
    folder.mkdir(parents=True)
    for n in range(1201):
        (folder / f"A-1h-{n}.zip").write_bytes(b"")
    parts = archive_table.ArchiveReader(str(tmp_path)).partitions()
    assert len(parts) == 3 and len({path for part in parts for path, *_ in part.zips}) == 1201
