"""Removing word sequences that earlier documents hold, by super-k-mer partitioning.

Consecutive windows of words that share a minimiser travel as one packed
string to its bucket; there the windows are sorted, and equal ones stand side by side.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.arrays import SpanHash, ranges, words
from quarry.llm.repeated_windows import Units, Windows, find_repeated


def _sorted_windows(size: int):
    def classes(data: np.ndarray, offsets: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(string, place in it, smallest id that holds it) of every window."""
        starts, ends, first = words(data, offsets)
        n = np.maximum(np.diff(first) - size + 1, 0)
        string = np.repeat(np.arange(len(n)), n)
        at = ranges(first[:-1], n)
        keys = SpanHash(data)(starts[at], ends[at + size - 1]) if len(at) else np.zeros(0, np.uint64)
        order = np.argsort(keys, kind="stable")
        begin = np.flatnonzero(np.concatenate(([True], keys[order][1:] != keys[order][:-1]))[:len(order)])
        earliest = np.empty(len(at), np.int64)
        if len(at):
            earliest[order] = np.repeat(np.minimum.reduceat(ids[string[order]], begin), np.diff(np.append(begin, len(order))))
        return string, at - first[string], earliest
    return classes


def _kept_words(docs: pa.Table, units: Units, covered: np.ndarray) -> pa.Table:
    removed = np.concatenate(([0], np.cumsum(covered)))
    kept = []
    for a, b in zip(units.first[:-1].tolist(), units.first[1:].tolist(), strict=True):
        own = np.flatnonzero(~covered[a:b]) + a
        size = units.ends[own] - units.starts[own] + 1  # with the space behind it
        kept.append(units.data[ranges(units.starts[own], size)].tobytes()[:-1].decode())
    return pa.table({"doc_id": docs.column("doc_id"), "n_words": pa.array(np.diff(units.first), pa.int64()),
                     "n_removed": pa.array(np.diff(removed[units.first]), pa.int64()), "kept": pa.array(kept, pa.string())})


def drop_repeated_words(docs: DataFrame, window: int = 13, anchor: int = 3) -> DataFrame:
    """Every document without the words that any repeated window covers.

    A window is ``window`` words in a row, unchanged; it is repeated if it also
    starts in a document with a smaller ``doc_id``, judged on the input.
    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept`` (the words
    left, one space apart). Null and empty texts have no words; rows without
    an id come after all others, and rows that share one count as one document.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    what = Windows(window, anchor, True, _sorted_windows(window))
    return find_repeated(docs, what, _kept_words, f"doc_id {kind}, n_words long, n_removed long, kept string")


def repeated_words_report(docs: DataFrame, window: int = 13) -> DataFrame:
    """:func:`drop_repeated_words` with a checksum in place of the text."""
    return drop_repeated_words(docs, window).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
