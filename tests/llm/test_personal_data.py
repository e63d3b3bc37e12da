"""Spans against Python's regular expressions; all persons and numbers are made up."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from barlake.llm import personal_data as pd
from tests.llm.conftest import words


def luhn(text: str) -> bool:
    digits = [int(c) for c in text if c.isdigit()][::-1]
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0


def count(text: str) -> int:
    return sum(c.isdigit() for c in text)


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 16 <= count(s) <= 19 and luhn(s)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= count(s) <= 15),
}
TEXTS = [
    None, "", "é 🙂 a.b+c@mail.example.com, x@y", "a@b.c_d@e.f a@b@c.d .@-.-", "1.2.3.4.5.6.7.8 300.1.1.1 001.002.003.255 1.2.3",
    "4111 1111 1111 1111 and 4111-1111-1111-1112 4111  1111", "4" * 40, "+1 (555) 010-9999 +49 30 1234567. +1 2", "+" * 50,
    "a" * 200_000, "1." * 50_000, "a@b" + ".c" * 50_000, "0" * 100_000, "+1" + " " * 100_000,
]


@pytest.mark.parametrize("text", TEXTS)
def test_base_spans_equal_plain_matches(documents, text):
    got, = pd.find_personal_data(documents((1, text))).collect()
    found = [[f"{k}:{m.start()}:{m.end()}" for m in re.finditer(p, text or "", re.A) if ok(m.group())]
             for k, (p, ok) in PLAIN.items()]
    assert [got.n_email, got.n_ip, got.n_card, got.n_phone] == [len(f) for f in found]
    listed = ",".join(s for f in found for s in f)
    assert got.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
    assert set(listed.split(",")) <= set(got.spans.split(","))


@pytest.mark.parametrize("text, kinds", [
    ("IBAN GB82 WEST 1234 5698 7654 32.", {"iban"}), ("IBAN GB82 WEST 1234 5698 7654 33.", set()),
    ("call 555-010-9999 now", {"local_phone"}), ("part 555-010-9999 now", set()),
    ("password=abc123xyz9", {"secret"}), ("size = abc123xyz9", set())])
def test_checksums_and_context_decide(documents, text, kinds):
    got, = pd.find_personal_data(documents((1, text))).collect()
    assert {s.split(":")[0] for s in got.spans.split(",") if s} == kinds


def test_redaction_replaces_spans_and_nothing_else(documents):
    plain = " ".join(words(1, 50))
    docs = documents((1, "🙂 to a@b.example, +1 555 010 9999 5!"), (2, plain), (3, None), (4, ""), (4, "10.0.0.1"))
    got = pd.redact(docs)
    assert got.columns == docs.columns and got.where(F.col("_cover") != "c").count() == 0
    assert sorted((r.doc_id, r.text or "-") for r in got.collect()) == [
        (1, "🙂 to <EMAIL>, <PHONE>!"), (2, plain), (3, "-"), (4, "-"), (4, "<IP>")]


def test_empty_table(documents):
    docs = documents((1, "a")).limit(0)
    assert pd.find_personal_data(docs).count() == 0 and pd.redact(docs).count() == 0
