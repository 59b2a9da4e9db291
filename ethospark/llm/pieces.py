"""Cutting texts into the pieces that a word-level BPE vocabulary encodes one by one.

The vocabulary's rules: canonical composition, lower case letter by letter,
white space only separates, then contractions, runs of letters, single digits
and runs of other signs are pieces of their own.  Special tokens are found in
the raw text first.  As no piece crosses white space, texts are cut there and
the ids of each distinct stretch are remembered.
"""

from __future__ import annotations

import json
import re
import string
import sys
import unicodedata
from array import array
from collections.abc import Callable
from functools import lru_cache

import regex

#: Split pattern of the vocabulary's pre-tokenizer.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
#: Separators for str.split() that are no white space to the vocabulary.
NO_SPACE = re.compile("[\x1c-\x1f]")
SPACE = re.compile("[\t-\r \x85\xa0  -     　]+")


@lru_cache(maxsize=4)
def vocabulary(path: str) -> dict:
    """The parsed vocabulary file."""
    with open(path, encoding="utf-8") as f:
        return json.load(f)


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


def little_endian(ids: list[int]) -> bytes:
    """Ids as unsigned 32-bit integers, lowest byte first."""
    out = array("I", ids)
    if sys.byteorder == "big":
        out.byteswap()
    return out.tobytes()


def pieces(stretch: str) -> list[str]:
    """The pieces of a lower-case text without white space."""
    word = stretch.rstrip(string.punctuation)
    if word.isalpha():  # the common case of a word with signs after it
        return [word, stretch[len(word) :]] if len(word) < len(stretch) else [word]
    return PIECE.findall(stretch)


class PieceEncoder:
    """Texts to token ids as little-endian 32-bit bytes, given the encoding of one piece.

    At most ``limit`` distinct stretches and pieces each are remembered; a full
    memory is emptied, which costs time but never changes a result.
    """

    def __init__(self, path: str, encode_piece: Callable[[str], list[int]], limit: int = 300_000):
        self._piece, self._limit = encode_piece, limit
        self._letters = str.maketrans(byte_letters())
        self._special = {t["content"]: little_endian([t["id"]]) for t in vocabulary(path)["added_tokens"]}
        self._cut = re.compile("(" + "|".join(map(re.escape, self._special)) + ")") if self._special else None
        self._stretches: dict[str, bytes] = {}
        self._pieces: dict[str, bytes] = {}

    def __call__(self, text: str | None) -> bytes:
        if not text:
            return b""
        if self._cut and "<" in text and self._cut.search(text):
            parts = self._cut.split(text)
            return b"".join(self._special[p] if k % 2 else self._plain(p) for k, p in enumerate(parts))
        return self._plain(text)

    def _plain(self, text: str) -> bytes:
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        text = text.lower()
        parts = [p for p in SPACE.split(text) if p] if NO_SPACE.search(text) else text.split()
        known = self._stretches
        try:
            return b"".join([known[p] for p in parts])
        except KeyError:
            if len(known) > self._limit:
                known.clear()
            for p in parts:
                if p not in known:
                    known[p] = b"".join(map(self._ids, pieces(p)))
            return b"".join([known[p] for p in parts])

    def _ids(self, piece: str) -> bytes:
        ids = self._pieces.get(piece)
        if ids is None:
            if len(self._pieces) > self._limit:
                self._pieces.clear()
            letters = piece.encode().decode("latin-1").translate(self._letters)
            ids = self._pieces[piece] = little_endian(self._piece(letters))
        return ids
