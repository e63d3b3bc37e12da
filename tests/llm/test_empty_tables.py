"""Learnt operators and pipeline stages on empty tables and repeated rows."""

from pyspark.sql import functions as F

import corpus_pipeline
from barlake.llm import quality, toxicity
from barlake.sources.tables import read_table


def test_stages_give_nothing_for_no_documents(spark, odd):
    none = read_table(spark, odd, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, odd).count() == 0


def test_models_learnt_from_nothing_still_score(spark, odd, documents):
    labels = read_table(spark, odd, "labels").limit(0)
    docs = documents((1, "some text"), (1, "some text"), (2, None))
    grades = quality.grade(docs, quality.fit(docs.limit(0), labels)).collect()
    assert len(grades) == 3
    scores = toxicity.score_toxicity(docs, toxicity.fit(docs.limit(0), labels, F.lit(True))).collect()
    assert len(scores) == 3 and all(0 <= r.score <= 1 for r in scores)


def test_repeated_rows_get_the_same_result(spark, odd, documents):
    rated, labels = read_table(spark, odd, "documents"), read_table(spark, odd, "labels")
    text = rated.where("text IS NOT NULL").orderBy("doc_id").first().text
    docs = documents((1, text), (1, text), (2, text))
    for got in (quality.grade(docs, quality.fit(rated, labels)), toxicity.score_toxicity(docs, toxicity.fit(rated, labels, F.lit(True)))):
        assert len({tuple(r)[1:] for r in got.collect()}) == 1 and got.count() == 3
