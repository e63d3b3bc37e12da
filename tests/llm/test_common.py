"""Helpers that the text operators share."""

from pyspark.sql import functions as F

from barlake.llm.common import likely_among


def test_likely_among_keeps_all_wanted_rows_and_few_others(spark):
    rows = spark.range(-50_000, 50_000).select(F.col("id").alias("doc_id"), F.lit("t").alias("part"), F.lit("b").alias("bits"))
    ids = rows.where("doc_id % 20 = 0").select(F.col("doc_id").alias("node"))
    found = likely_among(rows, ids, "doc_id")
    assert found.columns == rows.columns
    kept = {r.doc_id for r in found.collect()}
    assert kept >= set(range(-50_000, 50_000, 20)) and len(kept) < 15_000
    assert likely_among(rows, ids, "doc_id", most_bits=1 << 15).where("doc_id % 20 = 0").count() == 5_000


def test_likely_among_nothing_is_nothing(spark):
    rows = spark.range(100).withColumnRenamed("id", "doc_id")
    assert likely_among(rows, rows.limit(0), "doc_id").count() == 0
