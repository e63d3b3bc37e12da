"""Every job and the pipeline on the regular and the odd tables."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from barlake.llm import jobs
from barlake.sources.tables import read_table

PER_DOCUMENT = ["alike_documents", "document_quality", "document_toxicity", "personal_data", "token_file_round_trip",
                "lines_without_repeats"]


@pytest.mark.parametrize("name", PER_DOCUMENT)
def test_one_row_per_document(spark, odd, name):
    want = sorted(r.doc_id for r in read_table(spark, odd, "documents").select("doc_id").collect())
    assert sorted(r.doc_id for r in getattr(jobs, name)(spark, odd).select("doc_id").collect()) == want


@pytest.mark.parametrize("name", ["nearest_vectors", "benchmark_leak_pairs", "license_notices", "web_archive_round_trip",
                                  "benchmark_searches"])
def test_other_jobs_give_rows(spark, odd, name):
    assert getattr(jobs, name)(spark, odd).count() > 0


def test_pipeline_stages_keep_the_columns_of_documents(spark, odd):
    docs = read_table(spark, odd, "documents")
    *filters, (_, last) = corpus_pipeline.STAGES
    for _, stage in filters:
        assert stage(spark, docs, odd).columns == docs.columns
    assert {"doc_id", "sequence_id", "offset"} <= set(last(spark, docs, odd).columns)


def test_whole_pipeline_packs_what_the_filters_keep(spark, odd):
    docs = read_table(spark, odd, "documents")
    pieces = corpus_pipeline.run(spark, odd)
    kept = {r.doc_id for r in pieces.select("doc_id").distinct().collect()}
    assert 0 < len(kept) < docs.count() and kept <= {r.doc_id for r in docs.select("doc_id").collect()}
    filled = [r.n for r in pieces.groupBy("sequence_id").agg(F.sum("length").alias("n")).orderBy("sequence_id").collect()]
    assert set(filled[:-1]) == {2048} and filled[-1] <= 2048
