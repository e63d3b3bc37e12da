"""Runnable jobs over the landed text, page and vector tables.

Each takes ``(spark, tables_dir)``, reads whole tables from that folder, and
returns a DataFrame. Files that a job writes go under the shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm import (
    benchmark_leaks,
    lexical_search,
    licenses,
    line_dedup,
    neighbours,
    packing,
    quality,
    shingle_join,
    token_files,
    toxicity,
    warc,
)
from barlake.llm import personal_data as personal_data_spans
from barlake.session import apply_session_conf, run_dir
from barlake.sources.tables import read_table


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    apply_session_conf(spark)
    return read_table(spark, tables_dir, name)


def token_file_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in the token files, read back from them."""
    return token_files.round_trip(spark, _table(spark, tables_dir, "documents"), run_dir(spark, "tokens"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest found of every hundredth vector among all others."""
    vectors = _table(spark, tables_dir, "embeddings")
    return neighbours.nearest(vectors, vectors["vec_id"] % 100 == 0)


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data found in every document."""
    return personal_data_spans.find_personal_data(_table(spark, tables_dir, "documents"))


def web_archive_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's record, read back from the web archives written for them."""
    return warc.round_trip(spark, _table(spark, tables_dir, "pages"), run_dir(spark, "warc"))


def benchmark_leak_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return benchmark_leaks.find_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def alike_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's component of texts that share nine tenths of their
    three-word shingles."""
    like = shingle_join.Likeness(words=3, percent=90, spare_percent=100)
    return shingle_join.join_alike(_table(spark, tables_dir, "documents"), like)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity score. A third of all ids is held out: their
    labels are never learnt from."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    scores = toxicity.score_toxicity(docs, toxicity.fit(docs, labels, ~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's expected quality grade, and whether to keep it."""
    docs = _table(spark, tables_dir, "documents")
    return quality.grade(docs, quality.fit(docs, _table(spark, tables_dir, "labels")))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence notice in the documents."""
    return licenses.find_licenses(_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences with a steady mixture of sources."""
    return packing.pack(_table(spark, tables_dir, "documents"))


def lines_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that three or more documents share, as
    the digest of what is left."""
    left = line_dedup.drop_repeated_lines(_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def benchmark_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.best_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
