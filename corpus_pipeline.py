"""From raw documents to packed training sequences, one stage after another.

Every stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents. The folder
``tables_dir`` holds the tables that stages learn from or compare with.

Defined results: documents with a NULL or empty text are graded like others, pass
the filters that compare texts, and are packed as an end id. Rows without an id are
never near copies of others. Rows that repeat an id stay or go together where only
ids are compared. An empty table gives no sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barlake.llm import benchmark_leaks, packing, personal_data, quality, shingle_join
from barlake.llm.common import staged
from barlake.session import apply_session_conf
from barlake.sources.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that the model of rated texts puts in the lowest grade."""
    apply_session_conf(spark)
    rated = read_table(spark, tables_dir, "documents")
    return quality.keep_good(docs, quality.fit(rated, read_table(spark, tables_dir, "labels")))


def keep_one_of_alike(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    apply_session_conf(spark)
    return shingle_join.drop_alike(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that hold benchmark items."""
    apply_session_conf(spark)
    return benchmark_leaks.drop_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put placeholders in the place of personal data."""
    apply_session_conf(spark)
    return personal_data.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack all texts into training sequences."""
    apply_session_conf(spark)
    return packing.pack(docs)


STAGES = [
    ("quality", keep_good_text),
    ("near_copies", keep_one_of_alike),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name.replace("_", "-"))
    return docs
