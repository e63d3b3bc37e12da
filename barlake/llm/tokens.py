"""Token ids of whole texts from a byte-level vocabulary file.

Such a vocabulary never joins text across the border between a non-space
character and white space. So a text is cut there, and each distinct piece is
encoded once per worker; repeated words cost one look-up. The vocabulary's own
marks, such as the end of a text, are ids of their own wherever a text spells them
out. The ids equal those of encoding the whole text at once.
"""

from __future__ import annotations

import os
import re
import threading
from array import array
from collections.abc import Iterator, Sequence

import numpy as np

VOCABULARY = "byte_bpe_50k.json"
# White space as the vocabulary's own pattern sees it: str.isspace() less the four separators 1C to 1F.
PIECE = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
WIDE_SPACE = re.compile(r"\s\s|\x00")
OPENING = "\x00"
SPAN = 1_000_000  # characters whose pieces are held at once


def vocabulary_path(path: str | None = None) -> str:
    """The given file, or the default vocabulary in the folder TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def cut_text(text: str) -> list[str]:
    """The pieces of a text. Where white space only comes singly, splitting at
    spaces and before line breaks gives valid pieces faster; their leading space
    is left out, and a piece without one starts with OPENING."""
    if WIDE_SPACE.search(text):
        return [key(piece) for piece in PIECE.findall(text)]
    pieces = text.replace("\n", f" {OPENING}\n").split(" ")
    pieces[0] = OPENING + pieces[0]
    return pieces


def key(piece: str) -> str:
    return piece[1:] if piece[0] == " " and piece[1:2] != OPENING else OPENING + piece


def whole(piece: str) -> str:
    """A piece with its leading white space, as it stands in the text."""
    return piece[1:] if piece[:1] == OPENING else " " + piece


class PieceEncoder:
    """Encodes texts to little-endian id bytes of ``width`` bytes each.

    ``remember`` bounds the pieces kept, and longer pieces than ``longest``
    are encoded anew each time, so memory stays bounded on any input.
    """

    def __init__(self, path: str, remember: int = 1_500_000, longest: int = 48):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.bytes_of = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        for token, i in vocabulary.items():  # a byte-level vocabulary writes each byte as one character
            self.bytes_of[i] = len(token)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.added = {t.content: np.array([i], dtype=self.dtype).tobytes()
                      for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.between = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")")
        self.marks = {m: array(self.dtype.char, self.tokenizer.encode(m, add_special_tokens=False).ids).tobytes() for m in ",."}
        self.known: dict[str, bytes] = {}
        self.remember, self.longest = remember, longest

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """Id bytes of each text; NULL gives none."""
        out: list[bytes] = []
        some: list[list[str]] = []
        held = 0
        for text in texts:
            if text and any(mark in text for mark in self.added):
                parts = self.between.split(text)
                ids = [self.added[mark] for mark in parts[1::2]]
                out += self._join(some)
                out.append(b"".join(x for pair in zip(self.encode(parts[::2]), [*ids, b""]) for x in pair))
                some, held = [], 0
                continue
            if text and len(text) > SPAN:
                out += self._join(some)
                out.append(b"".join(b"".join(self._join([part])) for part in _spans(text)))
                some, held = [], 0
                continue
            some.append(cut_text(text) if text else [])
            held += len(some[-1])
            if held > SPAN // 4:
                out += self._join(some)
                some, held = [], 0
        return out + self._join(some)

    def _join(self, cut: list[list[str]]) -> list[bytes]:
        keep_for_now()
        known = self.known
        missing = list(set().union(*cut).difference(known))
        known.update(self._encode_pieces(self._with_known_word(missing)))
        out = [b"".join(map(known.__getitem__, pieces)) for pieces in cut]
        full = len(known) > self.remember
        for piece in missing:
            if full or len(piece) > self.longest:
                del known[piece]
        return out

    def _with_known_word(self, missing: list[str]) -> list[str]:
        """Put together the ids of known words that a comma or full stop follows;
        a letter never shares an id with one. Returns the other pieces."""
        known, rest = self.known, []
        for piece in missing:
            mark = self.marks.get(piece[-1:])
            word = known.get(piece[:-1]) if mark and piece[-2:-1].isalpha() else None
            if word is None:
                rest.append(piece)
            else:
                known[piece] = word + mark
        return rest

    def _encode_pieces(self, pieces: list[str]) -> dict[str, bytes]:
        """Ids of each piece. Pieces that start with white space are encoded as
        one text and told apart by the number of bytes that each id stands for."""
        inner = [p for p in pieces if p and p[0] != OPENING and not p[-1].isspace()]
        alone = [p for p in pieces if not p or p[0] == OPENING or p[-1].isspace()]
        coded = self.tokenizer.encode_batch_fast([whole(p) for p in alone], add_special_tokens=False) if alone else []
        new = {piece: array(self.dtype.char, c.ids).tobytes() for piece, c in zip(alone, coded)}
        for i in range(0, len(inner), 10_000):
            part = inner[i:i + 10_000]
            joined = self.tokenizer.encode_batch_fast([" " + " ".join(part)], add_special_tokens=False)[0].ids
            ids = np.array(joined, dtype=self.dtype)
            ends = np.cumsum([len(p.encode()) + 1 for p in part])
            cuts = (np.searchsorted(np.cumsum(self.bytes_of[ids]), ends) + 1) * self.dtype.itemsize
            data, start = ids.tobytes(), 0
            for piece, cut in zip(part, cuts.tolist()):
                new[piece] = data[start:cut]
                start = cut
        return new


def _spans(text: str) -> Iterator[list[str]]:
    """The pieces of a very long text, some at a time."""
    start, width = 0, SPAN
    while start < len(text):
        found = PIECE.findall(text, start, start + width)
        if start + width < len(text):
            if len(found) == 1:  # one piece fills the span: look further for its end
                width *= 2
                continue
            found.pop()  # its end may lie beyond the span
        yield [key(piece) for piece in found]
        start += sum(map(len, found))
        width = SPAN


IDLE_SECONDS = 5
_encoders: dict[str, PieceEncoder] = {}
_idle: list[threading.Timer] = []


def encoder(path: str) -> PieceEncoder:
    """One encoder per worker process and file. Spark keeps workers for later
    tasks of any kind, so an encoder that stays idle is let go with its pieces."""
    if path not in _encoders:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        _encoders[path] = PieceEncoder(path)
    keep_for_now()
    return _encoders[path]


def keep_for_now() -> None:
    """Put off the time when idle encoders are let go."""
    while _idle:
        _idle.pop().cancel()
    _idle.append(threading.Timer(IDLE_SECONDS, _encoders.clear))
    _idle[0].daemon = True
    _idle[0].start()
