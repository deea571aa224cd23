"""Removing long byte strings that earlier documents hold, by suffix arrays.

Text that may repeat is brought together by its minimisers and held in shards
of bounded size. Each shard gets a suffix array and the common prefixes of
neighbouring suffixes; those that share at least the wanted length stand side
by side. Shards are merged by looking the strings of one up in the sorted
strings of the others by binary search.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.arrays import runs, slices
from quarry.llm.repeated_windows import Units, Windows, find_repeated
from quarry.llm.suffix_array import common_prefixes, suffix_array

ARRAY_BYTES = 1 << 20


def _groups(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of all strings of ``size`` bytes in order, and the first place of each group of equal ones."""
    n = len(data)
    left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(n)
    padded = np.concatenate((data, np.zeros(8, np.uint8))).astype(np.uint64)
    keys, eights = np.zeros(n, np.uint64), np.zeros(n + 8, np.uint64)
    for k in range(8):
        eights[:n] |= padded[k:n + k] << np.uint64(56 - 8 * k)
        if k < 4:  # nine bits a byte: 0 is the end mark
            keys |= np.where(left > k, padded[k:n + k] + np.uint64(1), 0).astype(np.uint64) << np.uint64(27 - 9 * k)
    order = suffix_array(keys, 4, left)
    shared = common_prefixes(data, eights, order, left)
    long = left[order] >= size
    # A suffix shorter than the length can't share it, so groups are unbroken.
    return order[long], np.flatnonzero(shared[long] < size)


def _suffix_classes(size: int):
    def classes(data: np.ndarray, offsets: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(string, place in it, smallest id that holds it) of every ``size`` bytes."""
        shards, merged, earliest = [], np.zeros(0, f"S{size}"), np.zeros(0, np.int64)
        cuts = slices(offsets, ARRAY_BYTES)
        for a, b in cuts:
            own = data[offsets[a]:offsets[b]]
            places, first = _groups(own, offsets[a:b + 1] - offsets[a], size)
            places = places + offsets[a]
            string = np.searchsorted(offsets, places, "right") - 1
            least = np.minimum.reduceat(ids[string], first) if len(first) else earliest[:0]
            group = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(places))))
            if len(cuts) == 1:
                return string, places - offsets[string], least[group]
            texts = np.lib.stride_tricks.sliding_window_view(data, size)[places[first]].copy().view(f"S{size}")[:, 0] \
                if len(first) else merged[:0]
            shards.append((string, places - offsets[string], group, texts))
            at = np.searchsorted(merged, texts)
            known = merged[np.minimum(at, len(merged) - 1)] == texts if len(merged) else np.zeros(len(texts), bool)
            np.minimum.at(earliest, at[known], least[known])
            merged = np.insert(merged, at[~known], texts[~known])
            earliest = np.insert(earliest, at[~known], least[~known])
        if not shards:
            none = np.zeros(0, np.int64)
            return none, none, none
        return tuple(np.concatenate(c) for c in zip(*(
            (string, place, earliest[np.searchsorted(merged, texts)][group]) for string, place, group, texts in shards),
            strict=True))
    return classes


def _kept_bytes(docs: pa.Table, units: Units, covered: np.ndarray) -> pa.Table:
    removed = np.concatenate(([0], np.cumsum(covered)))
    starts, _ = runs(covered, units.first)
    kept = [units.data[a:b][~covered[a:b]].tobytes()
            for a, b in zip(units.first[:-1].tolist(), units.first[1:].tolist(), strict=True)]
    return pa.table({"doc_id": docs.column("doc_id"), "n_bytes": pa.array(np.diff(units.first), pa.int64()),
                     "n_removed": pa.array(np.diff(removed[units.first]), pa.int64()),
                     "n_spans": pa.array(np.diff(np.searchsorted(starts, units.first)), pa.int64()),
                     "kept": pa.array(kept, pa.binary())})


def drop_repeated_bytes(docs: DataFrame, length: int = 50, anchor: int = 12) -> DataFrame:
    """Every document without the bytes that any repeated string of ``length`` bytes covers.

    A string is repeated if it also starts in a document with a smaller
    ``doc_id``, judged on the input. Returns ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (unbroken removed stretches) and ``kept``, the
    bytes left; a cut may fall inside a character. Null texts are empty; rows
    without an id come after all others, and rows that share one count as one
    document.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    what = Windows(length, anchor, False, _suffix_classes(length))
    return find_repeated(docs, what, _kept_bytes,
                         f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_bytes_report(docs: DataFrame, length: int = 50) -> DataFrame:
    """:func:`drop_repeated_bytes` with a checksum in place of the bytes."""
    return drop_repeated_bytes(docs, length).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
