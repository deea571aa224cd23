"""Numpy views of Arrow text columns, and array helpers for work inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: list[np.ndarray] = []


def flat_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the n + 1 offsets between them; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def slices(offsets: np.ndarray, most: int) -> list[tuple[int, int]]:
    """Runs of whole texts of about ``most`` bytes together, so that arrays made for one run stay small."""
    out, first = [], 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        out.append((first, last))
        first = last
    return out


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each pair, one after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finishing steps of the SplitMix generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


class SpanHash:
    """64-bit hashes of any spans of a byte array, each in constant time.

    Equal bytes have equal hashes wherever they stand.
    """

    def __init__(self, data: np.ndarray):
        n = len(data) + 1
        if not _powers or len(_powers[0]) < n:
            size = max(n, 1 << 16)
            _powers[:] = [np.cumprod(np.concatenate(([np.uint64(1)], np.full(size - 1, base, np.uint64))))
                          for base in (_BASE, _INVERSE)]
        self._sums = np.zeros(n, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * _powers[0][:n - 1], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * _powers[1][starts])


def byte_table(chars: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


_SPACE = byte_table(SPACES)


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of true values that don't cross an offset."""
    cut = np.zeros(len(inside) + 1, bool)
    cut[offsets] = True
    before = np.concatenate(([False], inside[:-1])) if len(inside) else inside
    after = np.concatenate((inside[1:], [False])) if len(inside) else inside
    return (np.flatnonzero(inside & (~before | cut[:-1])),
            np.flatnonzero(inside & (~after | cut[1:])) + 1)


def words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray | None = None
          ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and n + 1 offsets of each text's words among them.

    Words are runs of bytes other than ASCII white space, or of the given bytes.
    """
    inside = ~_SPACE[data] if word_bytes is None else word_bytes[data]
    starts, ends = runs(inside, offsets)
    return starts, ends, np.searchsorted(starts, offsets)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
