"""Words of many texts at once, as 64-bit hashes in numpy arrays.

Texts stay UTF-8 bytes.  A table maps each byte to a number, or to zero where
it separates words; A-Z count as a-z.  A word's hash is a polynomial of its
bytes' numbers, taken from running sums, so no Python object is made per word.
Two different words have the same hash with a chance of about one in 2**64.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ethospark.llm.arrow import text_offsets

ROOT = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(ROOT, -1, 1 << 64)
#: Bytes hashed at once; bounds the scratch arrays however long a text is.
SPAN = 1 << 19


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of unsigned 64-bit integers over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def exact_bytes(separators: bytes) -> np.ndarray:
    """A number for each byte: zero for separators."""
    out = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(ROOT)) | np.uint64(1)
    out[np.frombuffer(separators, np.uint8)] = 0
    return out


def byte_numbers(separators: bytes) -> np.ndarray:
    """A number for each byte: zero for separators, the same for both cases of A-Z."""
    out = exact_bytes(separators)
    out[0x41:0x5B] = out[0x61:0x7B]
    return out


#: Words end at ASCII white space.
BY_SPACE = byte_numbers(b" \t\n\x0b\x0c\r")
#: Words are runs of ASCII letters, digits and all characters beyond ASCII.
BY_SIGN = byte_numbers(bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))


class Words(NamedTuple):
    """All words in order: hash, first byte and end in the joined texts, and each text's first word (and the end)."""

    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


_powers: list[np.ndarray] = []


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the polynomial's root, and their inverses."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, SPAN + (1 << 12))
        _powers[:] = [np.multiply.accumulate(np.full(size, x, np.uint64)) for x in (ROOT, INVERSE)]
    return _powers[0][:n], _powers[1][:n]


def words(texts: pa.Array, numbers: np.ndarray) -> Words:
    """The words of an array of texts; a null text has none."""
    raw, at = text_offsets(texts)
    inside = (numbers != 0)[raw]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    filled = at[1:] > at[:-1]
    heads, tails = at[:-1][filled], at[1:][filled] - 1
    opens[heads], closes[tails] = inside[heads], inside[tails]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    hashes = np.empty(len(start), np.uint64)
    i = 0
    while i < len(start):
        k = max(i + 1, int(np.searchsorted(end, start[i] + SPAN, side="right")))
        base = start[i]
        power, inverse = powers(int(end[k - 1] - base))
        sums = np.zeros(len(power) + 1, np.uint64)
        np.cumsum(numbers[raw[base : end[k - 1]]] * power, out=sums[1:])
        hashes[i:k] = (sums[end[i:k] - base] - sums[start[i:k] - base]) * inverse[start[i:k] - base]
        i = k
    return Words(mix(hashes), start, end, np.searchsorted(start, at))
