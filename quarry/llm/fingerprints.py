"""Document fingerprints by locally consistent parsing.

A text is cut into phrases at places that depend only on a few neighbouring
symbols: deterministic coin tossing shrinks every symbol to a label of fewer
than six values that still differs from its neighbour's, and a phrase starts at
each highest label. Every phrase gets a name made from its symbols, the names
form the next, shorter text, and so on. Equal substrings therefore share all
phrases but those at their ends, wherever they stand.

A fingerprint holds, for three levels of phrases, the smallest of several
hashes over the names. The share of equal values estimates how many phrases
two texts share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.arrays import mix

LEVELS, SLOTS = 3, 32
ENOUGH = 8  # phrases on a level that make it worth comparing
_FACTORS = mix(np.arange(1, SLOTS + 1, dtype=np.uint64)) | np.uint64(1)
_ONE = np.uint64(1)


def _labels(symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Twice the lowest bit in which a symbol differs from the one before it, plus the bit's value."""
    one = symbols.dtype.type(1)
    before = np.empty_like(symbols)
    before[1:] = symbols[:-1]
    before[first] = symbols[first] ^ one
    differ = symbols ^ before
    differ[differ == 0] = one
    low = np.bitwise_count((differ - one) & ~differ)
    return (2 * low + ((symbols >> low.astype(symbols.dtype)) & one).astype(np.uint8)).astype(np.uint8)


def parse(symbols: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The phrase names of several texts in a row, and the offsets between the texts."""
    n = len(symbols)
    if not n:
        return symbols, offsets
    new = np.concatenate(([True], symbols[1:] != symbols[:-1]))
    new[offsets[offsets < n]] = True
    at = np.flatnonzero(new)  # a run of one symbol counts as one, so that neighbours differ
    length = np.diff(np.append(at, n)).astype(np.uint64)
    symbols = np.where(length > 1, mix(symbols[at] * np.uint64(3) + length), symbols[at])
    offsets = np.searchsorted(at, offsets)
    n = len(symbols)
    first = np.unique(offsets[offsets < n])
    labels = _labels(symbols, first)
    for _ in range(3):
        labels = _labels(labels, first)
    left = np.concatenate(([0], labels[:-1]))
    right = np.concatenate((labels[1:], [0]))
    left[first] = 0
    right[first[1:] - 1] = 0
    start = (labels > left) & (labels > right)
    start[first] = True
    at = np.flatnonzero(start)
    place = np.arange(n) - np.repeat(at, np.diff(np.append(at, n)))
    names = mix(np.add.reduceat(mix(symbols + np.uint64(0x9E3779B97F4A7C15) * (place + 1).astype(np.uint64)), at))
    return names, np.searchsorted(at, offsets)


def fingerprints(texts: list[bytes]) -> np.ndarray:
    """One row of bytes for each text: the numbers of phrases (at most 255), then the hashes, by level."""
    offsets = np.concatenate(([0], np.cumsum([len(t) for t in texts]))).astype(np.int64)
    names = np.frombuffer(b"".join(texts), np.uint8).astype(np.uint64) + _ONE
    out = np.zeros((len(texts), LEVELS, 1 + SLOTS), np.uint8)
    for level in range(LEVELS):
        names, offsets = parse(names, offsets)
        counts = np.diff(offsets)
        out[:, level, 0] = np.minimum(counts, 255)
        full = np.flatnonzero(counts)
        if len(full):
            for k, factor in enumerate(_FACTORS):
                least = np.minimum.reduceat(names * factor, offsets[full])
                out[full, level, 1 + k] = (mix(least) >> np.uint64(56)).astype(np.uint8)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How alike fingerprints are, row by row, from 0 to 1.

    The level with the longest phrases counts on which both texts have enough
    of them. Two empty texts are alike, an empty and another one are not.
    """
    enough = np.minimum(a[:, :, 0], b[:, :, 0]) >= ENOUGH
    level = np.where(enough.any(axis=1), LEVELS - 1 - np.argmax(enough[:, ::-1], axis=1), 0)
    row = np.arange(len(a))
    equal = (a[row, level, 1:] == b[row, level, 1:]).mean(axis=1)
    chance = 1 / 256  # of two different hashes to agree in the byte that is kept
    out = np.clip((equal - chance) / (1 - chance), 0, 1)
    return np.where((a[:, 0, 0] == 0) | (b[:, 0, 0] == 0), (a[:, 0, 0] == b[:, 0, 0]).astype(float), out)


def _with_followers(docs: DataFrame, parts: int) -> DataFrame:
    """Documents dealt out by ranges of ids and sorted; behind each range stands, as a
    guest, the document that follows its last one."""
    cuts = docs.agg(F.percentile_approx("doc_id", [k / parts for k in range(parts)], 10 * parts).alias("cuts"),
                    F.min("doc_id").alias("first")).first()
    bounds = np.array(sorted({cuts.first, *(cuts.cuts or [])} - {None}), np.int64)

    @F.pandas_udf("array<struct<part:int,guest:boolean>>")
    def places(ids):
        out = []
        known = ids.notna().to_numpy()
        values = ids.fillna(0).to_numpy().astype(np.int64)
        part = np.searchsorted(bounds, values, "right") - 1
        for value, k, has in zip(values.tolist(), part.tolist(), known.tolist(), strict=True):
            if not has:
                out.append([{"part": -1, "guest": False}])
            elif bounds[k] == value:  # it also follows the range before, and the first one follows the last
                out.append([{"part": k, "guest": False}, {"part": (k or len(bounds)) - 1, "guest": True}])
            else:
                out.append([{"part": k, "guest": False}])
        import pandas as pd
        return pd.Series(out)

    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.explode(places("doc_id")).alias("at"))
            .select("doc_id", "text", "at.part", "at.guest").repartition("part")
            .sortWithinPartitions("part", "guest", "doc_id", "text"))


def compare_with_followers(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are.

    In the edited copy the last half of the characters is replaced by as many
    from the start of the next document by ascending id; the first one follows
    the last. Returns ``doc_id``, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, ``near_edited`` (likeness to the
    edited copy) and ``near_next`` (to the next document).

    One row per input row. A null text is empty. Rows that share an id are
    ordered by text. Rows without an id have no next document: it counts as empty.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last row so far, whose follower is not known yet
        for batch in _and_end(batches):
            rows = [] if batch is None else list(zip(*(c.to_pylist() for c in batch.columns), strict=True))
            rows = ([held] if held else []) + rows
            held = rows.pop() if batch is not None and rows else None
            after = rows[1:] + ([held] if held else [])
            size = 0
            first = 0
            for k, row in enumerate(rows):  # about a million characters at a time
                size += len(row[1])
                if size >= 1 << 20 or k == len(rows) - 1:
                    yield _compared(rows[first:k + 1], after[first:k + 1])
                    first, size = k + 1, 0

    return _with_followers(docs, parts).mapInArrow(compare, (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"))


def _and_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _compared(rows: list[tuple], after: list[tuple]) -> pa.RecordBatch:
    """``rows`` and the row behind each of them: (doc_id, text, part, guest)."""
    texts, edited, own = [], [], []
    for k, (doc_id, text, part, guest) in enumerate(rows):
        texts.append(text.encode())
        if not guest:
            follows = k < len(after) and after[k][2] == part and doc_id is not None
            half = len(text) // 2
            edited.append((text[:len(text) - half] + (after[k][1][:half] if follows else "")).encode())
            own.append((k, follows))
    if len(after) == len(rows):
        texts.append(after[-1][1].encode())
    prints = fingerprints(texts + [b""])
    at = np.array([k for k, _ in own], np.int64)
    following = np.array([k + 1 if follows else len(texts) for k, follows in own], np.int64)
    changed = fingerprints(edited) if edited else prints[:0]
    text_of = lambda p: [r.tobytes().hex() for r in p]
    return pa.RecordBatch.from_arrays([
        pa.array([rows[k][0] for k in at], pa.int64()), pa.array([len(rows[k][1]) for k in at], pa.int64()),
        pa.array([hashlib.sha256(e).hexdigest() for e in edited], pa.string()),
        pa.array(text_of(prints[at]), pa.string()), pa.array(text_of(changed), pa.string()),
        pa.array(likeness(prints[at], changed)), pa.array(likeness(prints[at], prints[following]))],
        ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])
