"""Byte-level byte-pair encoding of many pieces at once, as padded numpy matrices.

A rank file lists byte strings in the order in which they were merged; a
token's id is its rank.  A text is cut into pieces by a pattern, and in each
piece the leftmost of the adjacent pairs with the lowest rank merges until no
pair has one.

Texts are first cut where white space follows other signs, as every piece ends
there, and the ids of each distinct stretch are remembered.  Pieces that are
new in a batch are dealt by length into matrices, one row per piece.  In each
round all pairs of a matrix are looked up in a hash table, every row merges one
pair, and the matrix is compacted to one column less; rows without a pair to
merge leave it.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from ethospark.llm.arrow import add_columns
from ethospark.llm.words import mix

#: How the vocabularies that this module reads cut texts into pieces.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Unicode white space.
SPACE = r" \t-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
STRETCH = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
#: The rank of a pair that does not merge.
NEVER = np.int32(2**31 - 1)
#: Longer pieces are merged by themselves, at all places of the lowest pair at once.
WIDEST = 256
#: Cells of a matrix, to bound memory.
CELLS = 1 << 20


class PairTable:
    """A hash table in numpy arrays from pairs of ids to the rank of their merge."""

    def __init__(self, left: np.ndarray, right: np.ndarray, rank: np.ndarray):
        keys = left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)
        self._mask = np.uint64((1 << max(4, int(len(keys) * 4).bit_length())) - 1)
        self._keys = np.full(int(self._mask) + 1, 2**64 - 1, np.uint64)
        self._ranks = np.full(len(self._keys), NEVER, np.int32)
        slot, waiting = mix(keys) & self._mask, np.arange(len(keys))
        while len(waiting):
            free = waiting[self._ranks[slot[waiting]] == NEVER]
            self._keys[slot[free]], self._ranks[slot[free]] = keys[free], rank[free]  # the last of several takes a slot
            waiting = waiting[self._keys[slot[waiting]] != keys[waiting]]
            slot[waiting] = slot[waiting] + np.uint64(1) & self._mask

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, ``NEVER`` where there is none; negative ids have none."""
        keys = (left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)).ravel()
        slot = mix(keys) & self._mask
        out, held = self._ranks[slot], self._keys[slot]
        missed = np.flatnonzero((held != keys) & (out != NEVER))
        out[missed] = NEVER
        while len(missed):
            slot[missed] = slot[missed] + np.uint64(1) & self._mask
            found, held = self._ranks[slot[missed]], self._keys[slot[missed]]
            same = held == keys[missed]
            out[missed[same]] = found[same]
            missed = missed[~same & (found != NEVER)]
        return out.reshape(left.shape)


class ByteEncoder:
    """Texts to ids as little-endian 32-bit bytes, with the ranks of a file and a split pattern.

    Every token of more than one byte has to be the merge of two others, as in
    all vocabularies made by merging.  At most ``limit`` stretches of text and
    pieces each are remembered; a full memory is emptied, which never changes a result.
    """

    def __init__(self, path: str, pattern: str = PATTERN, limit: int = 200_000):
        with open(path, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        splits = [(ranks[t[:i]], ranks[t[i:]], r) for t, r in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        self._table = PairTable(*np.array(splits, np.int64).reshape(-1, 3).astype(np.int32).T)
        self._bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._whole = {token: np.array([rank], "<u4").tobytes() for token, rank in ranks.items()}
        self._pattern, self._limit = regex.compile(pattern), limit
        self._stretches: dict[str, bytes] = {}
        self._pieces: dict[str, bytes] = {}

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """The ids of each text; a null or empty text has none."""
        cut = [STRETCH.findall(t) if t else [] for t in texts]
        known = self._stretches
        if len(known) > self._limit:
            known.clear()
        new = {s: self._pattern.findall(s) for s in set().union(*cut) if s not in known}
        pieces = self._encoded({p for parts in new.values() for p in parts})
        known.update((s, b"".join([pieces[p] for p in parts])) for s, parts in new.items())
        return [b"".join([known[s] for s in stretches]) for stretches in cut]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self._tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def _encoded(self, pieces: set[str]) -> dict[str, bytes]:
        """A memory that holds the ids of all given pieces."""
        known = self._pieces
        if len(known) > self._limit:
            known.clear()
        buckets: dict[int, list[tuple[str, bytes]]] = {}
        for piece in pieces:
            if piece not in known:
                data = piece.encode()
                if data in self._whole:
                    known[piece] = self._whole[data]
                elif len(data) > WIDEST:
                    known[piece] = self._merge_long(self._bytes[np.frombuffer(data, np.uint8)]).astype("<u4").tobytes()
                else:
                    buckets.setdefault((len(data) - 1).bit_length(), []).append((piece, data))
        for power, bucket in buckets.items():
            rows = CELLS >> power
            for i in range(0, len(bucket), rows):
                part = bucket[i : i + rows]
                for row, ids in self._merged([data for _, data in part], 1 << power):
                    known[part[row][0]] = ids
        return known

    def _merged(self, pieces: list[bytes], width: int) -> Iterator[tuple[int, bytes]]:
        """The place of each piece in the list and its ids; each piece is a row of ``width`` cells."""
        raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(-1, width)
        sizes = np.array([len(p) for p in pieces])
        ids = np.where(np.arange(width) < sizes[:, None], self._bytes[raw], np.int32(-1))
        rows = np.arange(len(pieces))
        while len(rows):
            ranks = self._table(ids[:, :-1], ids[:, 1:]) if ids.shape[1] > 1 else np.full((len(rows), 1), NEVER)
            place = ranks.argmin(axis=1)  # the leftmost of the lowest
            lowest = ranks[np.arange(len(rows)), place]
            done = lowest == NEVER
            for row, size, own in zip(rows[done].tolist(), sizes[done].tolist(), ids[done].astype("<u4")):
                yield row, own[:size].tobytes()
            rows, sizes, ids, place = rows[~done], sizes[~done] - 1, ids[~done], place[~done]
            if len(rows):
                at = np.arange(len(rows))
                ids[at, place] = lowest[~done]
                stays = np.ones(ids.shape, bool)
                stays[at, place + 1] = False
                ids = ids[stays].reshape(len(rows), -1)
                ids = ids[:, : sizes.max()]

    def _merge_long(self, ids: np.ndarray) -> np.ndarray:
        """The ids of one long piece.

        A merge makes no pair of a lower rank, so all places of the lowest pair
        merge at once, from left to right.
        """
        ranks = np.append(self._table(ids[:-1], ids[1:]), NEVER)  # of each id with the next one
        while (lowest := ranks.min()) != NEVER:
            place = np.flatnonzero(ranks == lowest)
            first = np.append(True, np.diff(place) > 1)  # of places that follow each other, every second one merges
            place = place[(place - place[first][np.cumsum(first) - 1]) % 2 == 0]
            ids[place] = lowest
            ids, ranks = np.delete(ids, place + 1), np.delete(ranks, place + 1)
            place = place - np.arange(len(place))  # where the merged ids stand now
            near = np.unique(np.concatenate([place[place > 0] - 1, place[place < len(ids) - 1]]))
            ranks[near] = self._table(ids[near], ids[near + 1])
            ranks[-1] = NEVER
        return ids


@lru_cache(maxsize=2)
def byte_encoder(path: str) -> ByteEncoder:
    """The encoder of a rank file; a worker process keeps it for its later tasks."""
    return ByteEncoder(path)


def encode_texts(docs: DataFrame, path: str, text: str = "text", decoded: bool = False) -> DataFrame:
    """Replace ``text`` by its token ``ids``: binary, each id a little-endian unsigned 32-bit integer.

    ``path`` names a rank file that every worker can read.  With ``decoded``, a
    binary column of that name holds the bytes that the ids decode to.  A null or
    empty text has no ids and decodes to no bytes.  Rows stay as they are otherwise:
    nulls in other columns, repeated rows and further columns are passed on; columns
    already named ``ids`` (or ``decoded``) are replaced.
    """

    def make():
        encoder = byte_encoder(path)

        def run(texts: pa.Array) -> list[pa.Array]:
            ids = encoder.encode(texts.to_pylist())
            out = [pa.array(ids, pa.binary())]
            if decoded:
                out.append(pa.array([encoder.decode(x) for x in ids], pa.binary()))
            return out

        return run

    return add_columns(docs, text, "ids binary" + ", decoded binary" * decoded, make, keep_text=False)
