"""Token files and web archives: exact round trips."""

import glob
import tempfile
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from barlake.llm import packing, token_files, warc
from barlake.llm.tokens import vocabulary_path
from tests.llm.conftest import words

ROWS = [(5, "last"), (1, None), (3, ""), (None, "no id"), (2, " ".join(words(1, 5000)), "t"), (4, "twice", None), (4, "twice"),
        *[(i, " ".join(words(i, i)), f"s{i % 3}") for i in range(10, 60)]]


@pytest.fixture(scope="module")
def ids():
    tokenizer = Tokenizer.from_file(vocabulary_path())
    return lambda text, end: np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [end], dtype="<u4")


def test_token_files_hold_every_document_in_order(spark, documents, ids):
    got = token_files.round_trip(spark, documents(*ROWS), tempfile.mkdtemp(prefix="run-")).collect()
    at, want = 0, []
    for i, text, *_ in sorted(ROWS, key=lambda r: (r[0] is not None, r[0] or 0)):
        own = ids(text, 2)
        want.append((i, at, len(own), zlib.crc32(own)))
        at += len(own)
    assert sorted(map(tuple, got), key=lambda r: r[1]) == want


def test_packing_cuts_every_token_in_exactly_one_piece(documents, ids):
    got = packing.pack(documents(*ROWS), window=128, turn=32).collect()
    texts, places = {}, {}
    for i, text, *_ in ROWS:
        texts.setdefault(i, ids(text, 1))
    for r in got:
        assert r.ids_crc32 == zlib.crc32(texts[r.doc_id][r.start:r.start + r.length]) and r.doc_tokens == len(texts[r.doc_id])
        places.setdefault(r.sequence_id, []).append((r.offset, r.length, r.source))
    filled = [sum(n for _, n, _ in p) for _, p in sorted(places.items())]
    assert sorted(places) == list(range(len(places))) and set(filled[:-1]) == {128} and 0 < filled[-1] <= 128
    for p in places.values():
        at = 0
        for offset, length, _ in sorted(p):
            assert offset == at
            at += length
    assert sum(filled) == sum(len(ids(text, 1)) for _, text, *_ in ROWS)


def test_sources_keep_their_share_along_the_line(documents):
    rows = [(i, " ".join(words(i, 120)), "big" if i % 4 else "small") for i in range(200)]
    pieces = packing.pack(documents(*rows), window=4096, turn=256).toPandas()
    share = pieces.assign(small=pieces.length * (pieces.source == "small")).groupby("sequence_id")[["small", "length"]].sum()
    share = (share.small / share.length)[:-1]
    assert abs(share - 0.25).max() < 0.15


def test_empty_tables(spark, documents):
    docs = documents((1, "a")).limit(0)
    assert token_files.round_trip(spark, docs, tempfile.mkdtemp(prefix="run-")).count() == 0
    assert packing.pack(docs).count() == 0
    pages = docs.selectExpr("doc_id page_id", "lang url", "text html")
    assert warc.round_trip(spark, pages, tempfile.mkdtemp(prefix="run-")).count() == 0


PAGES = [(1, "http://a/x y", "<p>same</p>"), (7, None, "<p>same</p>"), (3, "http://b/\r\nX: y", None), (2, "u", ""),
         (None, "u", "<p>same</p>"), (9, "http://é/", "é" * 100_000), (4, "u", "WARC/1.1\r\n\r\n\x1f")]


def archive(spark, root, least_bytes=0):
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id bigint, url string, html string, digest string")
    return warc.write_warc(pages.coalesce(1), root, least_bytes)


@pytest.mark.parametrize("split", [100, 1 << 20])
def test_archives_give_back_every_page(spark, split):
    got = {r.page_id: r for r in warc.read_warc(archive(spark, tempfile.mkdtemp(prefix="run-")), split).collect()}
    assert len(got) == len(PAGES)
    for i, _, html in PAGES:
        data = (html or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(data), warc.payload_digest(data))
        assert got[i].payload == (data if got[i].record_type == "response" else None)
    assert {i: r.refers_to for i, r in got.items() if r.record_type == "revisit"} == {1: 7, None: 7, 2: 3}


def test_small_payloads_are_always_stored(spark):
    got = warc.read_warc(archive(spark, tempfile.mkdtemp(prefix="run-"), least_bytes=100)).collect()
    assert {r.record_type for r in got} == {"response"}


def test_reader_goes_on_after_damage(spark):
    root = tempfile.mkdtemp(prefix="run-")
    files = archive(spark, root)
    path, = glob.glob(root + "/*.warc.gz")
    whole = sum(1 for _ in warc.records_in(path, 0, 1 << 30))
    data = bytearray(open(path, "rb").read())
    data[30] ^= 0xFF  # within the first record
    with open(path, "wb") as f:
        f.write(data)
    assert warc.read_warc(files).count() == whole - 1


def test_requested_mixture_holds_while_both_sources_last(documents):
    rows = [(i, " ".join(words(i, 60 + i % 90)), "ab"[i % 2]) for i in range(600)]
    pieces = packing.pack(documents(*rows), window=2048, turn=128, shares={"a": 0.7, "b": 0.3}).toPandas()
    by_source = pieces.pivot_table(index="sequence_id", columns="source", values="length", aggfunc="sum").fillna(0)
    assert by_source.sum(axis=1).iloc[:-1].eq(2048).all()
    assert pieces.groupby("doc_id")["length"].sum().eq(pieces.groupby("doc_id")["doc_tokens"].first()).all()
    last = int(by_source["a"].cumsum().searchsorted(by_source["a"].sum() - 256))  # where "a" runs dry
    assert last > 10 and (by_source["a"].iloc[:last] / 2048 - 0.7).abs().max() < 0.1
    assert by_source["a"].iloc[last + 2:].sum() == 0
