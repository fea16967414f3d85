"""Numpy helpers over the UTF-8 bytes of a batch of texts, used inside tasks.

All fingerprints are 64-bit polynomial hashes modulo 2**64 with a random odd
value per byte.  One running sum over the bytes gives the fingerprint of any
substring, so a window of hundreds of bytes costs the same as a short one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUE = np.random.default_rng(20240607).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n-1) modulo 2**64; kept per process and grown as needed."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n + n // 4, 1 << 16), base, dtype=np.uint64)
        table[0] = 1
        _powers[base] = np.multiply.accumulate(table, out=table)
    return table[:n]


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts of an Arrow column, and the offsets of each text; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    off = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(off):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[off[0]:off[-1]], off - off[0]


def runs(offsets: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about ``most`` bytes, so that working arrays stay small."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1)
        yield first, min(last, n)
        first = last


def mix(h: np.ndarray) -> np.ndarray:
    """Spread fingerprints evenly over all 64 bits."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(32))


class Fingerprints:
    """Fingerprints of any substrings of one byte array."""

    def __init__(self, data: np.ndarray) -> None:
        n = len(data)
        self.sums = np.zeros(n + 1, np.uint64)
        self.sums[1:] = _BYTE_VALUE[data]
        self.sums[1:] *= _power_table(_BASE, n)
        np.cumsum(self.sums, out=self.sums)
        self.inverse = _power_table(pow(_BASE, -1, 2**64), n + 1)

    def windows(self, length: int) -> np.ndarray:
        """Of every window of ``length`` bytes, by start."""
        n = max(0, len(self.sums) - length)
        return mix((self.sums[length:] - self.sums[:n]) * self.inverse[:n])

    def spans(self, start: np.ndarray, end: np.ndarray | int) -> np.ndarray:
        """Of the substrings [start, end)."""
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start])


def fold_case(data: np.ndarray) -> np.ndarray:
    """A-Z in lower case; all other bytes as they are."""
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word (what ASCII white space separates), and how many words each text has."""
    inside = np.empty(len(data) + 2, bool)
    inside[0] = inside[-1] = False
    inside[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    start = np.flatnonzero(inside[1:-1] & (~inside[:-2] | first[:-1]))
    end = np.flatnonzero(inside[1:-1] & (~inside[2:] | first[1:])) + 1
    return start, end, np.diff(np.searchsorted(start, offsets))


def shingle_sets(data: np.ndarray, offsets: np.ndarray, k: int) -> list[np.ndarray]:
    """Each text's sorted set of fingerprints of ``k`` consecutive lower-cased words.

    A text of fewer words has its whole word sequence as one shingle; a text
    without words has an empty set.
    """
    start, end, counts = words(data, offsets)
    h = Fingerprints(fold_case(data)).spans(start, end)
    n = max(0, len(h) - k + 1)
    rolled = np.zeros(n, np.uint64)
    for i in range(k):
        rolled = rolled * np.uint64(_BASE) + h[i:i + n]
    rolled = mix(rolled)
    out, at = [], 0
    for c in counts.tolist():
        if c >= k:
            s = np.sort(rolled[at:at + c - k + 1])
            out.append(s[np.concatenate(([True], s[1:] != s[:-1]))])
        elif c:
            whole = np.uint64(c)
            for x in h[at:at + c]:
                whole = np.uint64((int(whole) * _BASE + int(x)) % 2**64)
            out.append(mix(np.array([whole])))
        else:
            out.append(np.zeros(0, np.uint64))
        at += c
    return out
