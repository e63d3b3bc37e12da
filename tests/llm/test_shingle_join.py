"""The similarity join against comparing every pair."""

from itertools import combinations

import numpy as np
import pytest

from barlake.llm import shingle_join
from barlake.llm.shingle_join import Likeness, alike_pairs, drop_alike, join_alike
from tests.llm.conftest import words


def brute_force(rows, size: int, percent: int):
    sets = {}
    for i, text, *_ in rows:
        t = (text or "").lower().split()
        sets[i] = {tuple(t[k:k + size]) for k in range(max(1, len(t) - size + 1))} if t else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a, b in combinations(sorted(sets), 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    return {i: (len(s), root[i]) for i, s in sets.items()}


def corpus():
    rows = [(1, None), (2, ""), (3, "two words"), (4, "Two WORDS"), (5, "  "), (6, "word"), (7, "a a a a a a a a a")]
    shared = words(99, 60)
    for family in range(8):
        base = words(family, 60 + 40 * family)
        for copy in range(6):  # each copy differs in more places than the one before
            text = list(base)
            for k in range(copy):
                text[(k * 17 + 5) % len(text)] = f"new{family}{k}"
            rows.append((100 * (family + 1) + copy, " ".join(text)))
        rows.append((100 * (family + 1) + 50, " ".join(words(family + 50, 80) + shared)))  # a passage that many quote
    return rows


@pytest.mark.parametrize("like", [Likeness(3, 90, 100), Likeness(), Likeness(5, 80, 0)])
@pytest.mark.parametrize("cell", [4_000_000, 300])
def test_same_components_as_all_pairs(documents, like, cell):
    rows = corpus()
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in join_alike(documents(*rows), like, cell).collect()}
    assert got == brute_force(rows, like.words, like.percent)


def test_large_group_of_near_copies_is_one_component(documents):
    base = words(1, 200)
    rows = [(i, " ".join([*base[:i % 190], f"x{i}", *base[i % 190 + 1:]])) for i in range(300)]
    got = join_alike(documents(*rows), Likeness(3, 90), cell_shingles=20_000).collect()
    assert {r.component_id for r in got} == {0}


@pytest.mark.parametrize("like", [Likeness(3, 90, 100), Likeness(), Likeness(5, 80, 0)])
def test_split_families_keep_all_links(documents, like):
    rows = corpus()
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in join_alike(documents(*rows), like, family_sets=1).collect()}
    assert got == brute_force(rows, like.words, like.percent)


def test_texts_that_quote_the_same_passages_are_no_family(documents, monkeypatch):
    passages = [words(1000 + k, 12) for k in range(30)]
    rows = [(i, " ".join(passages[i % 30] + words(i, 20) + passages[i * 7 % 30 - 1])) for i in range(400)]
    rows.append((400, rows[3][1] + " more"))
    met, links = [], shingle_join._links
    monkeypatch.setattr(shingle_join, "_links", lambda texts, like: met.append(texts.count()) or links(texts, like))
    got = join_alike(documents(*rows), family_sets=50).collect()
    assert {r.doc_id for r in got if r.component_id != r.doc_id} == {400}
    assert met[0] < 20


def test_near_copies_are_not_all_compared(monkeypatch):
    draw = np.random.default_rng(1)
    base, compared = draw.integers(0, 2**63, 200, dtype=np.uint64), []
    sets = [np.unique(np.concatenate([base[5:], draw.integers(0, 2**63, 5, dtype=np.uint64)])) for _ in range(3000)]
    alike = Likeness.alike
    monkeypatch.setattr(Likeness, "alike", lambda *sides: compared.append(1) or alike(*sides))
    assert len(alike_pairs(sets, Likeness())) == 2999 and len(compared) < 10_000


def test_null_and_repeated_ids(documents):
    got = join_alike(documents((None, "a b c"), (1, "a b c"), (1, "d e f"), (2, "d e f"))).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in got) == [(0, None), (1, 1), (1, 1), (2, 1)]


def test_one_document_of_each_group_stays(documents):
    docs = documents((1, "a b c"), (2, "A b c"), (3, ""), (4, None), (None, "a b c"))
    kept = drop_alike(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 3, 4]


def test_empty_table(documents):
    docs = documents((1, "a")).limit(0)
    assert join_alike(docs).count() == 0 and drop_alike(docs).count() == 0
