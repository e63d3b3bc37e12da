"""The zipped bar archive as a table: ``spark.read.format("bar_archive").load(folder)``.

Filters on trade_type, symbol, interval and day are applied to file paths before any
zip is opened, in SQL as well:

    CREATE TEMPORARY VIEW archive USING bar_archive OPTIONS (path '/data/mirror')

Small zips are read together, up to ``ZIPS_AT_ONCE`` or ``BYTES_AT_ONCE`` in a task, and
in batches, so in bounded memory. A damaged zip
that fits the filters fails the query with its name; others are never touched. Call
``register`` once per session.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition

from barlake.functions.values import DECIMAL_PATTERN, INTEGER_PATTERN, WHITESPACE
from barlake.sources.files import BAR_FIELDS, BATCH_ROWS, _lines, _open
from barlake.sources.filesystem import resolve

NUMBERS = ("open", "high", "low", "close", "volume")
COLUMNS = pa.schema([("file_key", pa.string()), ("line_no", pa.int64()), ("trade_type", pa.string()), ("symbol", pa.string()),
                     ("interval", pa.string()), ("day", pa.date32()), ("open_time", pa.int64())] + [(c, pa.float64()) for c in NUMBERS])
DDL = ("file_key string, line_no bigint, trade_type string, symbol string, interval string, day date, open_time bigint, "
       + ", ".join(f"{c} double" for c in NUMBERS))
BAR_ZIP = re.compile(r"(?:^|/)(data/(?:futures/)?(spot|um|cm)/daily/klines/([^/]+)/([^/]+)/[^/]*?(\d{4}-\d\d-\d\d)?\.zip)$")
PATH_COLUMNS = ("trade_type", "symbol", "interval", "day")
ZIPS_AT_ONCE = 500
BYTES_AT_ONCE = 8 << 20


class ZipsOfBars(InputPartition):
    """Per zip its path, its file_key and what the path tells."""

    def __init__(self, zips: list[tuple[str, str, dict]]):
        self.zips = zips


def _number(text: str | None, pattern: str, kind: type):
    text = (text or "").strip(WHITESPACE)
    return kind(text) if re.match(pattern, text) else None


class ArchiveReader(DataSourceReader):
    def __init__(self, root: str):
        self.root = root
        self.wanted: list[tuple[str, frozenset]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Take what paths can decide; Spark applies the rest to the rows."""
        for f in filters:
            name = f.attribute[0] if isinstance(f, (EqualTo, In)) else None
            if name in PATH_COLUMNS:
                self.wanted.append((name, frozenset([f.value] if isinstance(f, EqualTo) else f.value)))
            else:
                yield f

    def partitions(self) -> list[ZipsOfBars]:
        store, inner = resolve(self.root)
        scheme = self.root[:len(self.root) - len(inner)] if self.root.endswith(inner) else ""
        found, held = [], 0
        for info in store.get_file_info(fs.FileSelector(inner, recursive=True)):
            if info.type == fs.FileType.File and (m := BAR_ZIP.search(info.path)):
                day = dt.date.fromisoformat(m[5]) if m[5] else None
                told = dict(zip(PATH_COLUMNS, (*m.group(2, 3, 4), day)))
                if all(told[name] in values for name, values in self.wanted):
                    if not found or held + info.size > BYTES_AT_ONCE or len(found[-1].zips) == ZIPS_AT_ONCE:
                        found.append(ZipsOfBars([]))
                        held = 0
                    found[-1].zips.append((scheme + info.path, m[1], told))
                    held += info.size
        return found

    def read(self, partition: ZipsOfBars | None) -> Iterator[pa.RecordBatch]:
        rows: list[dict] = []
        for path, file_key, told in partition.zips if partition else []:  # none if no zip fits
            try:
                with _open(path) as source:
                    for n, values in enumerate(_lines(source, BAR_FIELDS), start=1):
                        line = dict(zip(BAR_FIELDS, values))
                        time = _number(line["open_time"], INTEGER_PATTERN, int)
                        if time is not None:
                            rows.append({"file_key": file_key, "line_no": n, **told, "open_time": time,
                                         **{c: _number(line[c], DECIMAL_PATTERN, float) for c in NUMBERS}})
                        if len(rows) == BATCH_ROWS:
                            yield pa.RecordBatch.from_pylist(rows, COLUMNS)
                            rows = []
            except Exception as error:
                raise ValueError(f"cannot read {path}: {error}") from error
        if rows:
            yield pa.RecordBatch.from_pylist(rows, COLUMNS)


class BarArchive(DataSource):
    @classmethod
    def name(cls) -> str:
        return "bar_archive"

    def schema(self) -> str:
        return DDL

    def reader(self, schema) -> ArchiveReader:
        return ArchiveReader(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make the format known to a session and let filters reach it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(BarArchive)
