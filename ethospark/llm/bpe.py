"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

The encoding of a string ends in one certain token, and dropping that token
leaves the encoding of the rest.  So each prefix of a piece needs one stored
token only.  An automaton over the vocabulary names the tokens that end at a
position; the right one is that which can follow the last token of the prefix
before it, that is, no merge would have joined the two across their border.
Following the stored tokens back from the end gives the ids.
"""

from __future__ import annotations

from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ethospark.llm.arrow import add_columns
from ethospark.llm.pieces import PieceEncoder, vocabulary

NEVER = 1 << 60


class PrefixEncoder:
    """Encodes one piece, given in byte letters, with the merges of a vocabulary file.

    The last letter of a piece and the end mark after it are one symbol, so
    tokens that end a piece match nowhere else.
    """

    def __init__(self, path: str, limit: int = 500_000):
        model = vocabulary(path)["model"]
        self._mark = model.get("end_of_word_suffix") or ""
        ids = {self._symbols(t): i for t, i in model["vocab"].items()}
        self._rank: dict[tuple[int, int], int] = {}
        self._parts: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(model["merges"]):
            a, b = (self._symbols(t) for t in (merge if isinstance(merge, list) else merge.split(" ")))
            left, right, whole = ids[a], ids[b], ids[a + b]
            if whole in self._parts:
                raise ValueError(f"two merges make token {whole}; prefixes then have no single last token")
            self._rank[left, right] = rank
            self._parts[whole] = rank, left, right
        self._edges: dict[tuple[int, bool], list[tuple[int, int]]] = {}
        self._follows: dict[int, bool] = {}
        self._limit = limit
        made: dict[int, bool] = {}
        self._automaton = ahocorasick.Automaton()
        for text, i in sorted(ids.items(), key=lambda x: self._parts.get(x[1], (-1,))[0]):
            made[i] = i not in self._parts and len(text) == 1
            if i in self._parts:
                _, left, right = self._parts[i]
                made[i] = made[left] and made[right] and not self._joined(left, right, whole=True)
            if made[i]:
                self._automaton.add_word(text, (i, len(text)))
        self._automaton.make_automaton()

    def _symbols(self, token: str) -> str:
        """One character per symbol: a letter with the end mark becomes a letter of its own range."""
        if self._mark and token.endswith(self._mark) and token != self._mark:
            token = token[: -len(self._mark)]
            return token[:-1] + chr(ord(token[-1]) + 0x1000)
        return token

    def _edge(self, token: int, last: bool) -> list[tuple[int, int]]:
        """What stands at a token's right (``last``) or left end while it is built, with the rank that replaces it."""
        key = token, last
        if key not in self._edges:
            out, until = [], NEVER
            while True:
                out.append((token, until))
                if token not in self._parts:
                    break
                until, left, right = self._parts[token]
                token = right if last else left
            self._edges[key] = out[::-1]
        return self._edges[key]

    def _joined(self, left: int, right: int, whole: bool = False) -> bool:
        """True if a merge takes symbols from both tokens before both are complete, or, unless ``whole``, after."""
        a, b, i, k = self._edge(left, True), self._edge(right, False), 0, 0
        while True:
            (x, x_until), (y, y_until) = a[i], b[k]
            if whole and x_until == y_until == NEVER:
                return False
            rank = self._rank.get((x, y), NEVER)
            if rank < x_until and rank <= y_until and rank < NEVER:
                return True
            if x_until == y_until == NEVER:
                return False
            if x_until <= y_until:
                i += 1
            else:
                k += 1

    def __call__(self, letters: str) -> list[int]:
        word = letters[:-1] + chr(ord(letters[-1]) + 0x1000) if self._mark else letters
        last: list[tuple[int, int] | None] = [None] * len(word)
        follows = self._follows
        for end, (token, size) in self._automaton.iter(word):
            if last[end] is not None:
                continue
            if size <= end:
                before = last[end - size]
                if before is None:
                    continue
                key = before[0] << 32 | token
                fits = follows.get(key)
                if fits is None:
                    if len(follows) > self._limit:
                        follows.clear()
                    fits = follows[key] = not self._joined(before[0], token)
                if not fits:
                    continue
            last[end] = token, size
        ids, end = [], len(word) - 1
        while end >= 0:
            token, size = last[end]
            ids.append(token)
            end -= size
        return ids[::-1]


@lru_cache(maxsize=2)
def text_encoder(path: str) -> PieceEncoder:
    """The encoder of whole texts; a worker process keeps it for its later tasks."""
    return PieceEncoder(path, PrefixEncoder(path))


@lru_cache(maxsize=2)
def token_texts(path: str) -> list[bytes]:
    """Each id's token as UTF-8 text."""
    config = vocabulary(path)
    names = {i: t for t, i in config["model"]["vocab"].items()} | {t["id"]: t["content"] for t in config["added_tokens"]}
    return [names.get(i, "").encode() for i in range(max(names) + 1)]


def decode(ids: bytes, path: str) -> bytes:
    """The tokens of little-endian 32-bit ids, joined by spaces, as the vocabulary has no decoder of its own."""
    return b" ".join(map(token_texts(path).__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode_texts(docs: DataFrame, path: str, text: str = "text", decoded: bool = False) -> DataFrame:
    """Replace ``text`` by its token ``ids``: binary, each id a little-endian unsigned 32-bit integer.

    With ``decoded``, a string column of that name holds the text that the ids
    decode to.  A null or empty text has no ids and decodes to an empty text.
    Rows stay as they are otherwise: nulls in other columns, repeated rows and
    further columns are passed on; a column already named ``ids`` is replaced.
    """

    def make():
        encode = text_encoder(path)

        def run(texts: pa.Array) -> list[pa.Array]:
            ids = [encode(t) for t in texts.to_pylist()]
            out = [pa.array(ids, pa.binary())]
            if decoded:
                out.append(pa.array([decode(x, path) for x in ids], pa.binary()).cast(pa.string()))
            return out

        return run

    return add_columns(docs, text, "ids binary" + ", decoded string" * decoded, make, keep_text=False)
