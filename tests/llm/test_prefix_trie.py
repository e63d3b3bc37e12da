"""The trie of conversations against a plain walk over all prefixes."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from barlake.llm import prefix_trie

DDL = "conv_id bigint, turn bigint, role string, text string, depth int, node string, path string"


def plain(turns, ids=()):
    """Rows as ``with_end_digests`` gives them, by the definition."""
    convs = {i: [] for i in ids}
    for conv, turn, role, text in turns:
        if conv is not None:
            convs.setdefault(conv, []).append((-1 if turn is None else turn, role or "", text or ""))
    convs = {i: tuple(t[1:] for t in sorted(rows)) for i, rows in convs.items()}
    members = defaultdict(list)
    for i in sorted(convs):
        for d in range(len(convs[i]) + 1):
            members[convs[i][:d]].append(i)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, own in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(own) - 1) * words
    return sorted((own[0], len(node), members[node[:-1]][0] if node else None, len(own), children[node], leaves[node], saved[node],
                   hashlib.sha256(",".join(str(i) for i in own if convs[i] == node).encode()).hexdigest())
                  for node, own in members.items())


@pytest.fixture(scope="module")
def found(spark):
    def run(turns, ids=None, **options):
        df = spark.createDataFrame([(*t, 1, "n", "p") for t in turns], DDL)
        more = None if ids is None else spark.createDataFrame([(i,) for i in ids], "conv_id bigint")
        got = prefix_trie.with_end_digests(prefix_trie.build(df, more, **options))
        assert got.columns == [*prefix_trie.NODE, "ends_sha256"]
        return sorted(map(tuple, got.collect()))

    return run


# Made-up chat turns.
ODD = [
    (1, 0, "user", "hello there"), (1, 1, "bot", "hello"), (2, 0, "user", "hello there"), (2, 1, "bot", "hello"), (2, 2, "user", "bye now"),
    (3, None, "user", "hello there"), (3, 1, "bot", "good day"), (4, 0, None, None), (5, 7, "", ""), (6, 0, "userhello", " there"),
    (7, 0, "user", "same"), (7, 0, "bot", "same"), (8, 1, "bot", "same"), (8, 2, "user", "same"), (None, 0, "user", "lost"),
    (9, 0, "user", "hello there"), (9, 0, "user", "hello there"), (-3, 0, "user", "no-break space is\ta word"),
]


def test_odd_turns(found):
    turns = [t for t in ODD if t[0] != 7]  # equal numbers: see below
    assert found(turns) == plain(turns)
    assert found(turns, [1, 20, 21, 21]) == plain(turns, [1, 20, 21])


def test_turns_with_equal_numbers_have_one_order(found):
    turns = [(c, 0, role, "same") for c, roles in ((1, "ab"), (2, "ba")) for role in roles]
    assert [r[:4] for r in found(turns)] == [(1, 0, None, 2), (1, 1, 1, 2), (1, 2, 1, 2)]


def test_no_conversations(found):
    assert found([]) == [] and found([], [5]) == plain([], [5])


@pytest.mark.parametrize("block_bits", [3, 20])
def test_branching_conversations(found, monkeypatch, block_bits):
    """Also with a sketch so small that it tells nothing."""
    monkeypatch.setattr(prefix_trie, "BLOCK_BITS", block_bits)
    monkeypatch.setattr(prefix_trie, "IDS_AT_ONCE", 7)
    draw = random.Random(4)
    turns = [(c, t, "user", f"turn {draw.choice('aaab')} " * draw.choice([1, 1, 2])) for c in range(300) for t in range(draw.randint(0, 7))]
    turns += [(1000 + c, t, "user", f"copy {t}") for c in range(60) for t in range(5)]
    assert found(turns, range(300), most_bits=3 if block_bits == 3 else 27) == plain(turns, range(300))


def test_long_conversation(found):
    turns = [(c, t, "user", f"turn {t}") for c in (1, 2) for t in range(3000 * c)]
    assert [r[:7] for r in found(turns)] == [
        (c, d, None if d == 0 else (1 if d <= 3001 else 2), 2 if d <= 3000 else 1, int(d < 6000), 1, max(0, 3000 - max(d - 1, 0)) * 2)
        for c, ds in ((1, range(3001)), (2, range(3001, 6001))) for d in ds]
