"""Hashed words against a plain split, and piecewise encoding against whole texts."""

import os
import re

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from barlake.llm import words as w
from barlake.llm.tokens import PieceEncoder, vocabulary_path
from tests.llm.conftest import words

TEXTS = ["", None, " ", "one", "One  tWo\tthree\n\nfour", "É é ß 日本 語", "x" * 3_000_000, "a b " * 700_000, "tail  "]


def test_words_of_whole_texts():
    column = pa.array(TEXTS)
    hashes, begin, end, first = w.hash_words(*w.text_bytes(column))
    expected = [re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode()) for t in TEXTS]
    assert np.diff(first).tolist() == [len(e) for e in expected]
    by_hash = {}
    for h, word in zip(hashes.tolist(), (x for e in expected for x in e)):
        assert by_hash.setdefault(h, word.lower()) == word.lower()
    assert len(set(by_hash.values())) == len(by_hash)


def test_shingles_of_short_and_repeating_texts():
    hashes, _, _, first = w.hash_words(*w.text_bytes(pa.array(["a b", "a b c", "a b c a b c", ""])))
    sizes = [len(w.shingles(hashes[a:b], 3)) for a, b in zip(first, first[1:])]
    assert sizes == [1, 1, 3, 0]


END = "<|endoftext|>"


@pytest.fixture(scope="module")
def coder():
    return PieceEncoder(vocabulary_path(), remember=500)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(vocabulary_path())


@pytest.mark.parametrize("text", [
    "plain words, and more.", "  lead and trail  ", "a\n\n\nb \n c\t\td", "don't 's 'S", "<|endoftext|> is text", "\x00 a\x00b",
    "a\x1cb \x1c c", " em 　space\x85", "日本 語。1234 5,6", "\r\nx\r\n", "🙂🙂 🙂", ".,., a. b,c", ""])
def test_pieces_give_the_ids_of_the_whole_text(coder, library, text):
    for t in (text, text + " " + text, "x" * 1_000_001 + text):
        got = np.frombuffer(coder.encode([t])[0], dtype=coder.dtype).tolist()
        assert got == library.encode(t, add_special_tokens=False).ids


@pytest.mark.parametrize("text", [END, f"{END} start", f"in the {END}  middle", f"end \n{END}", f"two{END}{END} in a row", f"{END}" * 5000,
                                  "<|endoftext| >", f"<|{END}|>", "word " * 300_000 + END + " word" * 300_000])
def test_marks_in_a_text_are_ids_of_their_own(coder, library, text):
    got = [np.frombuffer(b, dtype=coder.dtype).tolist() for b in coder.encode(["before", text, None, "after"])]
    assert got == [library.encode(t, add_special_tokens=False).ids for t in ("before", text, "", "after")]
    assert END not in text or 50256 in got[1]


def test_forgetting_pieces_changes_nothing(coder, library):
    texts = [" ".join(words(i, 300)) for i in range(20)] + [None]
    want = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    for _ in range(2):
        assert [np.frombuffer(b, dtype=coder.dtype).tolist() for b in coder.encode(texts)] == want
    assert len(coder.known) <= 500 + 20 * 300


def test_vocabulary_path_defaults_to_the_named_folder():
    assert vocabulary_path().startswith(os.environ["TOKENIZER_DIR"]) and vocabulary_path("x") == "x"
