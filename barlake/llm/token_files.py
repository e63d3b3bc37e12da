"""Token files: flat unsigned integer ids with 64-bit document offsets.

A folder holds, for each range of document ids,

- ``part-N.tokens``: the ids of its documents end to end, as little-endian
  unsigned integers of 16 bits, or 32 where the vocabulary needs them;
- ``part-N.offsets``: where each document starts in that file, counted in ids,
  and the end of the last one, as little-endian 64-bit integers;
- ``part-N.documents``: the documents' ids, as little-endian 64-bit integers.

Parts follow each other in ascending document id. A part's base, the number of
ids in all parts before it, is the prefix sum of their lengths, so any id of
the corpus has one address. Readers map the files into memory.

Defined results: a NULL or empty text is a document of the end id alone. A NULL
document id comes first and is stored as the smallest 64-bit integer. Rows that
repeat an id are separate documents, in the order of their texts. An empty
table gives a folder without parts and no rows. Other columns are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from barlake.llm.common import row_slices
from barlake.llm.tokens import encoder, vocabulary_path
from barlake.sources.filesystem import resolve, write_file

NULL_ID = -(2**63)
PART_DDL = "part string, documents bigint, tokens bigint, width int"
SLICE_BYTES = 8 << 20


def write_token_files(docs: DataFrame, root: str, end_id: int = 2, id_column: str = "doc_id",
                      text_column: str = "text", vocabulary: str | None = None) -> DataFrame:
    """Encode all texts and write them under ``root``, which all executors must
    share. Returns one row per part with its base; as many rows as parts pass
    through the driver."""
    path = vocabulary_path(vocabulary)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(path)
        end = np.array([end_id], dtype=coder.dtype).tobytes()
        ids: list[np.ndarray] = []
        lengths: list[int] = []

        def chunks():
            for batch in batches:
                texts = batch.column(1)
                for a, b in row_slices(texts.nbytes // max(1, len(texts)) * np.ones(len(texts)), SLICE_BYTES):
                    ids.append(batch.column(0).slice(a, b - a).fill_null(NULL_ID).to_numpy(zero_copy_only=False))
                    coded = coder.encode(texts.slice(a, b - a).to_pylist())
                    lengths.extend(len(c) // coder.dtype.itemsize + 1 for c in coded)
                    yield end.join(coded) + end

        stem = f"part-{TaskContext.get().partitionId():06d}"
        first = next(stream := chunks(), None)
        if first is None:
            return
        write_file(f"{root}/{stem}.tokens", _chain(first, stream))
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype("<i8")
        write_file(f"{root}/{stem}.offsets", [offsets.tobytes()])
        write_file(f"{root}/{stem}.documents", [np.concatenate(ids).astype("<i8").tobytes()])
        yield pa.RecordBatch.from_pydict({
            "part": [stem], "documents": [len(lengths)], "tokens": [int(offsets[-1])],
            "width": pa.array([coder.dtype.itemsize], pa.int32())})

    spark = docs.sparkSession
    rows = (docs.select(docs[id_column].cast("bigint").alias("id"), docs[text_column].alias("text"))
            .repartitionByRange("id").sortWithinPartitions("id", "text").mapInArrow(write, PART_DDL).collect())
    rows.sort(key=lambda r: r.part)
    bases = accumulate((r.tokens for r in rows), initial=0)
    parts = [(*r, base) for r, base in zip(rows, bases)]
    return spark.createDataFrame(parts, PART_DDL + ", base bigint").repartition(max(1, len(parts)))


def _chain(first: bytes, rest: Iterator[bytes]) -> Iterator[bytes]:
    yield first
    yield from rest


def map_file(path: str) -> pa.Buffer | pa.NativeFile:
    """Open a file for reading at any offset; local ones are mapped into memory."""
    store, inner = resolve(path)
    return pa.memory_map(inner) if store.type_name == "local" else store.open_input_file(inner)


def read_documents(root: str, part: str, width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of documents of one part: ids, offsets (one more), and their tokens."""
    with map_file(f"{root}/{part}.documents") as f:
        ids = np.frombuffer(f.read(), dtype="<i8")
    with map_file(f"{root}/{part}.offsets") as f:
        offsets = np.frombuffer(f.read(), dtype="<i8")
    with map_file(f"{root}/{part}.tokens") as f:
        for a, b in row_slices(np.diff(offsets), SLICE_BYTES // width):
            f.seek(int(offsets[a]) * width)
            data = f.read(int(offsets[b] - offsets[a]) * width)
            yield ids[a:b], offsets[a:b + 1], np.frombuffer(data, dtype=f"<u{width}")


def token_file_index(parts: DataFrame, root: str) -> DataFrame:
    """Read the files back: each document's id, its start in the whole corpus,
    its length and a CRC-32 of its ids as little-endian unsigned 32-bit integers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                for ids, offsets, tokens in read_documents(root, row["part"], row["width"]):
                    wide = memoryview(tokens.astype("<u4")).cast("B")
                    at = (offsets - offsets[0]) * 4
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array(ids, mask=ids == NULL_ID),
                        "start": offsets[:-1] + row["base"],
                        "n_tokens": np.diff(offsets),
                        "ids_crc32": pa.array([zlib.crc32(wide[a:b]) for a, b in zip(at, at[1:])], pa.int64()),
                    })

    return parts.mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def round_trip(spark: SparkSession, docs: DataFrame, root: str, end_id: int = 2) -> DataFrame:
    """Write all documents as token files and index what the files hold."""
    return token_file_index(write_token_files(docs, root, end_id), root)
