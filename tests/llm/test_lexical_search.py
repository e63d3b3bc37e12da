"""The automaton's ranking against a plain count of every document's terms."""

import math
import re
from collections import Counter

import pytest

from barlake.llm import jobs, lexical_search
from barlake.llm.lexical_search import best_documents
from barlake.sources.tables import read_table
from tests.llm.conftest import words

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain(docs, items, most=10):
    counted = [(i, Counter(terms(t))) for i, t in docs]
    counted = [(i, c) for i, c in counted if c]
    n, total = len(counted), sum(sum(c.values()) for _, c in counted)
    held = Counter(t for _, c in counted for t in c)
    out = []
    for item, text in items:
        found = []
        for doc, c in counted:
            m = 25 + 75 * sum(c.values()) * n // total
            found.append((-sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1)))
                               * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text) if c[t]), doc))
        out += [(item, k + 1, doc, -score) for k, (score, doc) in enumerate(sorted(found)[:most]) if score < 0]
    return sorted(out)


@pytest.fixture(scope="module")
def benchmark(spark):
    return lambda *rows: spark.createDataFrame([(*r, 1, "d") for r in rows], "item_id bigint, text string, rank int, doc_id string")


DOCS = [(1, "The cat, the CAT and a catalogue"), (2, "cat"), (3, "cat"), (4, "concatenate"), (5, None), (6, ""), (7, "... !"),
        (8, "ÉTÉ été Été"), (9, "x" * 50 + " cat_cat cat-9 " * 40), (10, "dog cat dog\ncat\tdog"), (11, "日本 語 cat\x00dog")]
ITEMS = [(1, "Cat cat dog"), (2, "été"), (3, "nothing here fits"), (4, None), (5, " ?"), (6, "9 The"), (7, "cat dog dog cat")]


def test_small_documents_with_odd_rows(spark, documents, benchmark):
    got = best_documents(documents(*DOCS), benchmark(*ITEMS))
    assert got.dtypes == [("item_id", "bigint"), ("rank", "int"), ("doc_id", "bigint"), ("score", "bigint")]
    assert sorted(map(tuple, got.collect())) == plain(DOCS, ITEMS)


def test_more_documents_than_places_and_more_parts(spark, documents, benchmark, monkeypatch):
    monkeypatch.setattr(lexical_search, "CELLS", 40)
    some = words(1, 60)
    docs = [(i, " ".join(words(i, 5) + some[i % 50:i % 50 + i % 9])) for i in range(300)]
    docs += [(1000 + i, docs[7][1]) for i in range(20)]
    items = [(i, " ".join(some[i:i + 6] * (1 + i % 3))) for i in range(20)]
    for part_chars in (10**6, 300):
        got = best_documents(documents(*docs), benchmark(*items, items[0]), part_chars=part_chars)
        assert sorted(map(tuple, got.collect())) == plain(docs, items)


def test_long_text_is_read_in_pieces(spark, documents, benchmark, monkeypatch):
    monkeypatch.setattr(lexical_search, "PIECE_BYTES", 7)
    docs = [(1, "été cat " * 2000 + "catfish"), (2, "a cat")]
    items = [(1, "cat été"), (2, "catfish")]
    index = lexical_search.Index(*zip(*items))
    (_, length, found, counts), = index.read(documents(docs[0]).select("text").toArrow().column(0).combine_chunks())
    assert length == 4001 and {index.terms[t]: n for t, n in zip(found, counts)} == {"cat": 2000, "été": 2000, "catfish": 1}


def test_nothing_to_search(spark, documents, benchmark):
    assert best_documents(documents(), benchmark(*ITEMS)).collect() == []
    assert best_documents(documents(*DOCS), benchmark()).collect() == []
    no_id = best_documents(documents((None, "cat"), (2, "cat")), benchmark((1, "cat"), (None, "cat")))
    assert [(r.item_id, r.rank, r.doc_id) for r in no_id.collect()] == [(1, 1, 2)]


def test_job_over_the_tables(spark, sf001):
    docs, items = read_table(spark, sf001, "documents"), read_table(spark, sf001, "benchmark")
    want = plain(docs.select("doc_id", "text").collect(), items.select("item_id", "text").collect())
    assert sorted(map(tuple, jobs.benchmark_searches(spark, sf001).collect())) == want
