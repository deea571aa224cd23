"""Finding windows of text that earlier documents hold too, over a whole corpus.

A window is a fixed number of units (bytes or words) in a row. Its minimiser is
the run of a few units inside it with the smallest hash, so equal windows have
equal minimisers wherever they stand. Consecutive windows that share one travel
as a single packed string to the minimiser's bucket, where all copies meet.

Documents are worked on in shards of bounded size. A shard sends every distinct
string once, however often it occurs there, with the smallest and largest id
of its documents; so a passage that a third of the corpus shares makes one
string per shard. The bucket answers with the smallest id that holds each
window, and the shard marks its own later copies.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.arrays import SpanHash, flat_bytes, mix, ranges, slices, words

SHARD_BYTES = 8 << 20
BUCKET_BYTES = 1 << 20  # of documents whose windows share a bucket, on average
SLICE_UNITS = 1 << 17    # units worked on at a time
NO_ID = (1 << 63) - 1


@dataclass(frozen=True)
class Units:
    """The bytes of some texts, where their units start and end, and each text's first unit."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @classmethod
    def of_bytes(cls, data: np.ndarray, offsets: np.ndarray) -> Units:
        at = np.arange(len(data) + 1)
        return cls(data, at[:-1], at[1:], offsets)

    @classmethod
    def of_words(cls, data: np.ndarray, offsets: np.ndarray) -> Units:
        """Words are set one space apart, so that equal runs of words are equal bytes."""
        starts, ends, first = words(data, offsets)
        lengths = ends - starts
        packed = np.full(int(lengths.sum()) + len(starts), 32, np.uint8)
        place = np.cumsum(lengths + 1) - (lengths + 1)
        packed[ranges(place, lengths)] = data[ranges(starts, lengths)]
        return cls(packed, place, place + lengths, first)


@dataclass(frozen=True)
class Windows:
    """What repeats are looked for: ``size`` units in a row, of bytes or of words.

    ``classes`` gets packed strings that may share windows and numbers their
    windows so that exactly the equal ones have equal numbers.
    """

    size: int
    anchor: int
    of_words: bool
    classes: Callable

    def units(self, data: np.ndarray, offsets: np.ndarray) -> Units:
        return Units.of_words(data, offsets) if self.of_words else Units.of_bytes(data, offsets)

    def count(self, data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The numbers of windows of packed strings of these sizes."""
        if self.of_words:
            sizes = np.diff(words(data, np.concatenate(([0], np.cumsum(sizes))))[2])
        return sizes - self.size + 1


@dataclass(frozen=True)
class PackedRuns:
    """Runs of windows with one minimiser, and the distinct strings they make."""

    units: Units
    begin: np.ndarray    # first unit of each run
    count: np.ndarray    # its number of windows
    doc: np.ndarray      # its text
    string: np.ndarray   # its string's number
    example: np.ndarray  # a run for each string
    anchor: np.ndarray   # where the minimiser starts, in units from the string's start
    bucket: np.ndarray


def _smallest(values: np.ndarray, across: int) -> np.ndarray:
    """The minimum of each ``across`` values in a row."""
    width, out = 1, values
    while 2 * width <= across:
        out = np.minimum(out[:-width], out[width:])
        width *= 2
    rest = across - width
    return np.minimum(out[:-rest], out[rest:]) if rest else out


def pack_runs(units: Units, what: Windows, n_buckets: int) -> PackedRuns:
    """The runs of all texts, found for a few texts at a time so that the arrays stay small."""
    parts = [_runs_of(units, a, b, what, n_buckets) for a, b in slices(units.first, SLICE_UNITS)
             if units.first[b] - units.first[a] >= what.size]
    begin, count, doc, hashes, anchor, bucket = (np.concatenate(p) for p in zip(*parts, strict=True)) if parts \
        else [np.zeros(0, np.int64)] * 6
    _, example, string = np.unique(hashes, return_index=True, return_inverse=True)
    return PackedRuns(units, begin, count, doc, string, example, anchor[example], bucket[example])


def _runs_of(units: Units, first_text: int, last_text: int, what: Windows, n_buckets: int) -> tuple[np.ndarray, ...]:
    first = units.first[first_text:last_text + 1]
    base = units.starts[first[0]]
    starts, ends = units.starts[first[0]:first[-1]] - base, units.ends[first[0]:first[-1]] - base
    spans = SpanHash(units.data[base:base + ends[-1]])
    hashes = spans(starts[:len(starts) - what.anchor + 1], ends[what.anchor - 1:])
    # The place in the low bits makes the leftmost of equal minimisers the smallest.
    low = np.uint64((1 << len(starts).bit_length()) - 1)
    at = (_smallest((hashes & ~low) | np.arange(len(hashes), dtype=np.uint64), what.size - what.anchor + 1) & low).astype(np.int64)
    whole, new = np.zeros(len(at) + 1, bool), np.ones(len(at), bool)
    new[1:] = at[1:] != at[:-1]
    for a, b in zip((first[:-1] - first[0]).tolist(), (first[1:] - first[0]).tolist(), strict=True):
        if b - a >= what.size:
            whole[a:b - what.size + 1] = new[a] = True
    begin = np.flatnonzero(new & whole[:-1])
    stop = np.minimum(np.append(begin[1:], len(at)), begin + what.size)  # a run never passes its minimiser
    count = stop - begin
    doc = np.searchsorted(first - first[0], begin, "right") - 1
    count = np.minimum(count, first[doc + 1] - first[0] - what.size + 1 - begin)
    anchor = at[begin]
    return (begin + first[0], count, doc + first_text, spans(starts[begin], ends[begin + count + what.size - 2]),
            anchor - begin, (hashes[anchor] % np.uint64(n_buckets)).astype(np.int64))


def _squeeze(*arrays: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(6).compress(b"".join(a.tobytes() for a in arrays))


def _open(blob: bytes) -> bytes:
    return zstandard.ZstdDecompressor().decompress(blob)


def _shard_units(docs: pa.Table, what: Windows) -> tuple[pa.Table, Units]:
    docs = docs.sort_by([("order", "ascending"), ("text", "ascending")])
    return docs, what.units(*flat_bytes(docs.column("text")))


def _by_bucket(runs: PackedRuns) -> tuple[np.ndarray, np.ndarray]:
    """Strings in the order of their buckets, and where each bucket starts."""
    order = np.lexsort((runs.example, runs.bucket))
    ordered = runs.bucket[order]
    return order, np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1]))) if len(order) else order


def _send(docs: pa.Table, what: Windows, n_buckets: int) -> pa.Table:
    shard = docs.column("shard")[0].as_py()
    docs, units = _shard_units(docs, what)
    runs = pack_runs(units, what, n_buckets)
    ids = docs.column("order").to_numpy()[runs.doc]
    low, high = np.full(len(runs.example), NO_ID), np.full(len(runs.example), -NO_ID - 1)
    np.minimum.at(low, runs.string, ids)
    np.maximum.at(high, runs.string, ids)
    start = units.starts[runs.begin[runs.example]] if len(runs.example) else runs.example
    size = units.ends[(runs.begin + runs.count + what.size - 2)[runs.example]] - start if len(runs.example) else start
    order, first = _by_bucket(runs)
    rows = []
    for a, b in zip(first.tolist(), np.append(first, len(order))[1:].tolist(), strict=True):
        own = order[a:b]
        rows.append((int(runs.bucket[own[0]]), len(own), _squeeze(
            size[own].astype(np.int32), runs.anchor[own].astype(np.int32), np.diff(low[own], prepend=0),
            high[own] - low[own]), _squeeze(units.data[ranges(start[own], size[own])])))
    return pa.table({"bucket": pa.array([r[0] for r in rows], pa.int64()), "shard": pa.array([shard] * len(rows), pa.int64()),
                     "n": pa.array([r[1] for r in rows], pa.int64()), "about": pa.array([r[2] for r in rows], pa.binary()),
                     "strings": pa.array([r[3] for r in rows], pa.binary())})


def _stretches(string: np.ndarray, place: np.ndarray, earliest: np.ndarray) -> tuple[np.ndarray, ...]:
    """Windows in a row with the same answer as one stretch, with its length."""
    by = np.lexsort((place, string))
    string, place, earliest = string[by], place[by], earliest[by]
    new = np.concatenate(([True], (string[1:] != string[:-1]) | (place[1:] != place[:-1] + 1) | (earliest[1:] != earliest[:-1])))
    begin = np.flatnonzero(new[:len(string)])
    return string[begin], place[begin], earliest[begin], np.diff(np.append(begin, len(string)))


def _has_twin(data: np.ndarray, offsets: np.ndarray, anchor: np.ndarray, what: Windows) -> np.ndarray:
    """Which strings may share a window with another one.

    Half of a window's other units at least stand on one side of its minimiser, so
    a string whose minimiser has the same neighbours nowhere else shares none.
    """
    half = (what.size - what.anchor + 1) // 2
    if what.of_words:
        starts, ends, first = words(data, offsets)
        spans = SpanHash(data)
        key = lambda a: spans(starts[a], ends[a + what.anchor + half - 1])
    else:
        first = offsets
        factors = mix(np.arange(1, what.anchor + half + 1, dtype=np.uint64))
        views = np.lib.stride_tricks.sliding_window_view(data, len(factors))
        key = lambda a: (views[a] * factors).sum(axis=1)
    out = np.zeros(len(anchor), bool)
    for start in (first[:-1] + anchor, first[:-1] + anchor - half):
        whole = (start >= first[:-1]) & (start + what.anchor + half <= first[1:])
        _, at, n = np.unique(key(start[whole]), return_inverse=True, return_counts=True)
        out[whole] |= n[at] > 1
    return out


def _answer(sent: pa.Table, what: Windows) -> pa.Table:
    """For each shard, the windows of its strings that a document before its last one holds."""
    n = sent.column("n").to_numpy()
    parts = []
    for count, blob in zip(n.tolist(), sent.column("about").to_pylist(), strict=True):
        about = _open(blob)
        small = np.frombuffer(about, np.int32, 2 * count)
        large = np.frombuffer(about, np.int64, 2 * count, 8 * count)
        low = np.cumsum(large[:count])
        parts.append((small[:count], small[count:], low, low + large[count:]))
    size, anchor, low, high = (np.concatenate(p) for p in zip(*parts, strict=True))
    data = np.frombuffer(b"".join(map(_open, sent.column("strings").to_pylist())), np.uint8)
    offsets = np.concatenate(([0], np.cumsum(size, dtype=np.int64)))
    # Equal strings from several shards are looked at once.
    coded = pa.Array.from_buffers(pa.large_binary(), len(size), [None, pa.py_buffer(offsets), pa.py_buffer(data)]).dictionary_encode()
    of = coded.indices.to_numpy()
    first = np.unique(of, return_index=True)[1]
    least, copies = np.full(len(first), NO_ID), np.bincount(of)
    np.minimum.at(least, of, low)
    distinct, distinct_offsets = flat_bytes(coded.dictionary)
    twins = np.flatnonzero(_has_twin(distinct, distinct_offsets, anchor[first], what))
    own_size = np.diff(distinct_offsets)[twins]
    own_offsets = np.concatenate(([0], np.cumsum(own_size)))
    string, place, earliest = what.classes(distinct[ranges(distinct_offsets[twins], own_size)], own_offsets, least[twins])
    string = twins[string]
    # All windows of a string without twins are held by its own documents only.
    alone = (copies > 1) | (low < high)[first]
    alone[twins] = False
    alone = np.flatnonzero(alone)
    n_windows = what.count(distinct[ranges(distinct_offsets[alone], np.diff(distinct_offsets)[alone])], np.diff(distinct_offsets)[alone])
    string = np.concatenate((string, np.repeat(alone, n_windows)))
    place = np.concatenate((place, ranges(np.zeros(len(alone), np.int64), n_windows)))
    earliest = np.concatenate((earliest, np.repeat(least[alone], n_windows)))
    string, place, earliest, length = _stretches(string, place, earliest)
    # Back to the strings as the shards sent them.
    sent_by = np.argsort(of, kind="stable")
    copy = sent_by[ranges((np.cumsum(copies) - copies)[string], copies[string])]
    place, earliest, length = (np.repeat(x, copies[string]) for x in (place, earliest, length))
    repeated = np.flatnonzero(earliest < high[copy])
    repeated = repeated[np.argsort(copy[repeated], kind="stable")]
    copy, place, earliest, length = copy[repeated], place[repeated], earliest[repeated], length[repeated]
    shard_of = np.repeat(np.arange(len(n)), n)[copy]
    number = copy - (np.cumsum(n) - n)[shard_of]
    cut = np.searchsorted(shard_of, np.arange(len(n) + 1))
    full = np.flatnonzero(np.diff(cut))
    spans_of = lambda a, b: _squeeze(number[a:b], place[a:b], length[a:b], earliest[a:b])
    return pa.table({"shard": sent.column("shard").take(pa.array(full)), "bucket": sent.column("bucket").take(pa.array(full)),
                     "n": pa.array(np.diff(cut)[full], pa.int64()),
                     "found": pa.array([spans_of(cut[k], cut[k + 1]) for k in full.tolist()], pa.binary())})


def _mark(docs: pa.Table, found: pa.Table, what: Windows, n_buckets: int) -> tuple[pa.Table, Units, np.ndarray]:
    """The shard's documents in order, their units, and which units a repeated window covers."""
    docs, units = _shard_units(docs, what)
    covered = np.zeros(len(units.starts) + 1, np.int64)
    if found.num_rows:
        runs = pack_runs(units, what, n_buckets)
        order, first = _by_bucket(runs)
        begins = dict(zip(runs.bucket[order[first]].tolist(), first.tolist(), strict=True))
        parts = []
        for bucket, n, blob in zip(*(found.column(c).to_pylist() for c in ("bucket", "n", "found")), strict=True):
            number, place, length, earliest = np.frombuffer(_open(blob), np.int64).reshape(4, n)
            parts.append((order[begins[bucket] + number], place, length, earliest))
        string, place, length, earliest = (np.concatenate(p) for p in zip(*parts, strict=True))
        copies = np.argsort(runs.string, kind="stable")
        many = np.bincount(runs.string, minlength=len(runs.example))
        run = copies[ranges((np.cumsum(many) - many)[string], many[string])]
        at = np.repeat(np.arange(len(string)), many[string])
        later = docs.column("order").to_numpy()[runs.doc[run]] > earliest[at]
        start = runs.begin[run[later]] + place[at[later]]
        np.add.at(covered, start, 1)
        np.add.at(covered, start + length[at[later]] + what.size - 1, -1)
    return docs, units, np.cumsum(covered[:-1]) > 0


def find_repeated(docs: DataFrame, what: Windows, finish: Callable, schema: str) -> DataFrame:
    """Mark the units of every document that a window covers which also starts in a
    document with a smaller ``doc_id``, and pass each shard's result to ``finish``.

    Rows without an id come after all others; rows that share an id count as one document.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_shards, n_buckets = total // SHARD_BYTES + 1, total // BUCKET_BYTES + 1
    sharded = docs.select("doc_id", F.coalesce("doc_id", F.lit(NO_ID)).cast("long").alias("order"),
                          F.coalesce("text", F.lit("")).cast("binary").alias("text"),
                          F.pmod(F.xxhash64("doc_id"), F.lit(n_shards)).alias("shard"))
    sent = sharded.groupBy("shard").applyInArrow(
        lambda t: _send(t, what, n_buckets), "bucket long, shard long, n long, about binary, strings binary")
    found = sent.groupBy("bucket").applyInArrow(lambda t: _answer(t, what), "shard long, bucket long, n long, found binary")
    return sharded.groupBy("shard").cogroup(found.groupBy("shard")).applyInArrow(
        lambda a, b: finish(*_mark(a, b, what, n_buckets)), schema)
