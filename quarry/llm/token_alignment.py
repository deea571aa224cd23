"""How the tokens of two vocabularies correspond, over a whole corpus.

Both encodings of a text cover the same bytes. Where a token of either one ends
at the same byte, the text can be cut; the parts between cuts are groups of
tokens that stand for the same bytes. The cuts are found by divide and conquer:
a common end near the middle is located by bisection, then both halves are
searched; a stretch without one is a single group.

Neither encoding joins a space to the character before it, so texts are split
into pieces at such spaces, and each distinct piece of a shard is encoded and
aligned once. How many documents link two ids is counted over the corpus, and
the counts come back to each shard for the pairs it holds.
"""

from __future__ import annotations

import json
import os
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import chain, count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.arrays import flat_bytes, ranges, slices
from quarry.session import new_work_dir

SPACE = "▁"  # how SentencePiece writes a space
SHARD_BYTES = 4 << 20
BATCH = 4096  # pieces encoded at a time

COUNTS = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
#: The first document of a shard carries the shard's links: how many each piece has, the pairs of ids, and which of them
#: a piece holds ``repeats`` times instead of once.
SHARD = ("shard long, pieces array<int>, piece_links array<int>, link_pair array<int>, repeated array<int>, repeats array<long>,"
         " pairs array<struct<a: int, b: int, docs: long>>")


def common_ends(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Places in ``a`` of the values that ``b`` has too; both ascend.

    All halves of one depth are searched together. ``left`` to ``right`` is
    what has been searched of each, from its middle outwards.
    """
    low, high = np.array([0]), np.array([len(a) if len(b) else 0])
    left = right = (low + high) // 2
    cuts, upwards = [low[:0]], True
    while len(low := low[alive := (left > low) | (right < high)]):
        high, left, right = high[alive], left[alive], right[alive]
        up = np.where(right < high, upwards | (left == low), False)
        at = np.where(up, right, left - 1)
        left, right = left - ~up, right + up
        found = b[np.minimum(np.searchsorted(b, a[at]), len(b) - 1)] == a[at]
        cuts.append(at[found])
        halves = np.concatenate((low[found], right[found])), np.concatenate((left[found], high[found]))
        middle = (halves[0] + halves[1]) // 2
        low, high = np.concatenate((low[~found], halves[0])), np.concatenate((high[~found], halves[1]))
        left, right = np.concatenate((left[~found], middle)), np.concatenate((right[~found], middle))
        upwards = not upwards
    return np.sort(np.concatenate(cuts))


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if printable, else the next after U+00FF."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class Encoders:
    """A byte-level BPE (a ``tokenizers`` file) beside a SentencePiece BPE, and the bytes of all their tokens."""

    def __init__(self, byte_level: bytes, sentence_piece: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has a task for every core
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self._a, self._b = Tokenizer.from_str(byte_level.decode()), SentencePieceProcessor(model_proto=sentence_piece)
        self._a.encode_special_tokens = True
        letters = byte_letters()
        entries = {i: bytes(letters[c] for c in t) if all(c in letters for c in t) else t.encode()
                   for t, i in self._a.get_vocab(with_added_tokens=True).items()}
        self.bytes_a = pa.array([entries.get(i, b"") for i in range(max(entries) + 1)], pa.large_binary())
        pieces = [(self._b.id_to_piece(i), self._b.is_byte(i)) for i in range(self._b.get_piece_size())]
        self.bytes_b = pa.array([bytes([int(p[3:5], 16)]) if is_byte else p.replace(SPACE, " ").encode()
                                 for p, is_byte in pieces], pa.large_binary())
        rules = json.loads(byte_level)
        apart = (rules.get("normalizer") is None and (rules.get("pre_tokenizer") or {}).get("type") == "ByteLevel"
                 and self._b.normalize("ﬁ Ａ  b") == f"{SPACE}ﬁ{SPACE}Ａ{SPACE * 2}b"
                 and not any(SPACE in p.lstrip(SPACE) for p, _ in pieces))
        self._apart, self._widths = apart, np.diff(flat_bytes(self.bytes_a)[1])
        self.split: Callable[[str], list[str]] = re.compile(r"(?<=\S) (?=.)", re.S).split if apart else lambda text: [text]

    def encode(self, pieces: list[str]) -> tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
        """The ids of all pieces in a row, and how many each has, in either vocabulary."""
        ends = np.cumsum([len(p.encode()) + 1 for p in pieces], dtype=np.int64)
        # Pieces stay apart when they are encoded in one text, unless white space at their edges would meet.
        alone = [k for k, p in enumerate(pieces) if not self._apart or p[0].isspace() or p[-1].isspace()]
        cuts = sorted({0, len(pieces), *range(0, len(pieces), BATCH), *alone, *(k + 1 for k in alone)})
        first = []
        for k in range(0, len(cuts) - 1, BATCH):
            texts = [" " + " ".join(pieces[a:b]) for a, b in pairwise(cuts[k:k + BATCH + 1])]
            first += [np.array(e.ids, np.int64) for e in self._a.encode_batch_fast(texts, add_special_tokens=False)]
        ids = np.concatenate(first) if first else ends
        widths = np.concatenate(([0], np.cumsum(self._widths[ids])))
        n = (np.diff(np.searchsorted(widths, np.concatenate(([0], ends)), "right")) if self._apart
             else np.array([len(i) for i in first], np.int64))
        second = self._b.encode(pieces, num_threads=1)
        return (ids, n), (np.fromiter(chain.from_iterable(second), np.int64), np.array([len(i) for i in second], np.int64))


def _sums(values: np.ndarray, of: np.ndarray, n: int) -> np.ndarray:
    """Exact sums of integers by their number in ``of``."""
    out = np.zeros(n, np.int64)
    np.add.at(out, of, values)
    return out


def _within(offsets: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The sum of each run of values between two offsets."""
    return np.diff(np.concatenate(([0], np.cumsum(values)))[offsets])


class Aligned:
    """Distinct pieces of text with the groups and links of their tokens."""

    def __init__(self, encoders: Encoders, pieces: list[str]):
        self.pieces = pieces
        text, cuts = flat_bytes(pa.array([" " + p for p in pieces], pa.string()))
        sides, self.whole = [], np.ones(len(pieces), bool)
        for (ids, n), vocabulary in zip(encoders.encode(pieces), (encoders.bytes_a, encoders.bytes_b), strict=True):
            data, ends = flat_bytes(vocabulary.take(pa.array(ids)))
            offsets = np.concatenate(([0], np.cumsum(n)))
            if not np.array_equal(data, text):  # some piece does not come back as it was
                self.whole &= [data[ends[offsets[k]]:ends[offsets[k + 1]]].tobytes() == text[cuts[k]:cuts[k + 1]].tobytes()
                               for k in range(len(pieces))]
            sides.append((ids, n, np.diff(ends)))
        ids, ends = [], []
        for side, n, widths in sides:
            kept = np.repeat(self.whole, n)
            ids.append(side[kept])
            ends.append(np.cumsum(widths[kept]))
        self.n_a, self.n_b = (np.where(self.whole, n, 0) for _, n, _ in sides)
        cuts = common_ends(*ends)
        group_ends = ends[0][cuts]
        groups = [np.searchsorted(group_ends, e) for e in ends]
        sizes = [np.bincount(g, minlength=len(cuts)) for g in groups]
        owner = np.repeat(np.arange(len(pieces)), self.n_a)[cuts]  # the piece of each group
        self.n_groups = np.bincount(owner, minlength=len(pieces))
        self.n_links = _sums(sizes[0] * sizes[1], owner, len(pieces))
        self.groups = self._written(ids, sizes)
        # Equal ids of a group are taken together, so that a long run of one token stays small.
        (group, a, times), (of_b, b, times_b) = (self._counted(g, i) for g, i in zip(groups, ids, strict=True))
        first = np.searchsorted(of_b, np.arange(len(cuts) + 1))
        partners = ranges(first[group], np.diff(first)[group])
        repeat = np.diff(first)[group]
        codes = (np.repeat(a, repeat) << 32) | b[partners]
        self.pairs, self.link_pair = np.unique(codes, return_inverse=True)
        self.link_piece, self.link_times = owner[np.repeat(group, repeat)], np.repeat(times, repeat) * times_b[partners]

    @classmethod
    def in_parts(cls, encoders: Encoders, pieces: list[str], size: int = 1 << 15) -> Aligned:
        """The same for any number of pieces, ``size`` at a time, so that only the results of all are held at once."""
        parts = [cls(encoders, pieces[k:k + size]) for k in range(0, max(1, len(pieces)), size)]
        whole = cls.__new__(cls)
        whole.pieces, whole.groups = pieces, list(chain.from_iterable(p.groups for p in parts))
        for name in ("whole", "n_a", "n_b", "n_groups", "n_links", "link_times"):
            setattr(whole, name, np.concatenate([getattr(p, name) for p in parts]))
        whole.link_piece = np.concatenate([p.link_piece + k * size for k, p in enumerate(parts)])
        whole.pairs, place = np.unique(np.concatenate([p.pairs for p in parts]), return_inverse=True)
        first = np.cumsum([0] + [len(p.pairs) for p in parts])
        whole.link_pair = np.concatenate([place[p.link_pair + k] for k, p in zip(first[:-1], parts, strict=True)])
        return whole

    @staticmethod
    def _counted(groups: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        both, times = np.unique((groups << 32) | ids, return_counts=True)
        return both >> 32, both & 0xFFFFFFFF, times

    def _written(self, ids: list[np.ndarray], sizes: list[np.ndarray]) -> list[bytes]:
        """The groups of each piece as text: ``a1,a2|b1;a3|b2,b3``."""
        place = [np.cumsum(s) for s in sizes]
        before = np.concatenate(([0], place[1][:-1])), place[0]  # tokens of the other side that come first
        order = np.concatenate([np.arange(len(i)) + np.repeat(o, s) for i, o, s in zip(ids, before, sizes, strict=True)])
        mark = [np.zeros(len(i), np.int64) for i in ids]
        mark[0][place[0] - 1], mark[1][place[1] - 1] = 1, 2
        entry = np.empty(len(order), np.int64)
        entry[order] = np.concatenate([i * 3 + m for i, m in zip(ids, mark, strict=True)])
        used, at = np.unique(entry, return_inverse=True)
        written = pa.array([b"%d%c" % (e // 3, b",|;"[e % 3]) for e in used.tolist()], pa.large_binary())
        data, offsets = flat_bytes(written.take(pa.array(at)))
        ends = offsets[np.concatenate(([0], np.cumsum(self.n_a + self.n_b)))]
        text = data.tobytes()
        return [text[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]


def _shard(encoders: Encoders, docs: pa.RecordBatch, shard: int) -> pa.RecordBatch:
    """The documents' own counts, their pieces, and with the first one the links of the shard."""
    known: dict[str, int] = defaultdict(count().__next__)  # numbers each new piece
    rows = [np.fromiter(map(known.__getitem__, encoders.split(text) if text else ()), np.int64)
            for text in docs.column(1).to_pylist()]
    found = Aligned.in_parts(encoders, list(known))
    rows = [r if found.whole[r].all() else r[:0] for r in rows]
    offsets = np.concatenate(([0], np.cumsum([len(r) for r in rows])))
    pieces = np.concatenate(rows)
    # Links are sorted by piece, since groups are; a document links a pair once, however often it holds it.
    first = np.searchsorted(found.link_piece, np.arange(len(known) + 1))
    n_docs = np.zeros(len(found.pairs), np.int64)
    for low, high in slices(offsets, 1 << 16):
        own = np.unique(np.repeat(np.arange(high - low), np.diff(offsets[low:high + 1])) * len(known)
                        + pieces[offsets[low]:offsets[high]])
        doc, piece = np.divmod(own, max(1, len(known)))
        n_links = np.diff(first)[piece]
        held = np.unique(np.repeat(doc, n_links) * len(found.pairs) + found.link_pair[ranges(first[piece], n_links)])
        n_docs += np.bincount(held % max(1, len(found.pairs)), minlength=len(found.pairs))
    digests = [sha256(b"".join([found.groups[k] for k in r.tolist()])[:-1]).hexdigest() if len(r) else "" for r in rows]
    total = lambda values: pa.array(_within(offsets, values[pieces]))
    only_first = lambda values: pa.ListArray.from_arrays(
        pa.array(np.concatenate(([0], np.full(len(rows), len(values)))), pa.int32()), values)
    pairs = pa.StructArray.from_arrays([pa.array(found.pairs >> 32, pa.int32()), pa.array(found.pairs & 0xFFFFFFFF, pa.int32()),
                                        pa.array(n_docs)], ["a", "b", "docs"])
    repeated = np.flatnonzero(found.link_times > 1)
    columns = {"doc_id": docs.column(0), "n_a": total(found.n_a), "n_b": total(found.n_b), "n_groups": total(found.n_groups),
               "n_links": total(found.n_links), "groups_sha256": pa.array(digests), "shard": pa.array(np.full(len(rows), shard)),
               "pieces": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(pieces, pa.int32())),
               "piece_links": only_first(pa.array(np.diff(first), pa.int32())),
               "link_pair": only_first(pa.array(found.link_pair, pa.int32())),
               "repeated": only_first(pa.array(repeated, pa.int32())),
               "repeats": only_first(pa.array(found.link_times[repeated])), "pairs": only_first(pairs)}
    return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def _scored(shard: pa.Table, found: pa.Table) -> pa.Table:
    """The documents of a shard with what the corpus counts say about their links."""
    flat = lambda name: shard.column(name).combine_chunks().flatten().to_numpy()
    n, best = np.zeros((2, found.num_rows), np.int64)
    at = found.column("at").to_numpy()
    n[at], best[at] = found.column("n").to_numpy(), found.column("best").to_numpy()
    links, pair, pieces = flat("piece_links"), flat("link_pair"), flat("pieces")
    piece, times = np.repeat(np.arange(len(links)), links), np.ones(len(pair), np.int64)
    times[flat("repeated")] = flat("repeats")
    offsets = np.concatenate(([0], np.cumsum(shard.column("pieces").combine_chunks().value_lengths().to_numpy())))
    out = shard.select(["doc_id", "n_a", "n_b", "n_groups", "n_links"])
    for name, values in (("n_best", best), ("count_sum", n)):
        out = out.append_column(name, pa.array(_within(offsets, _sums(values[pair] * times, piece, len(links))[pieces])))
    return out.append_column("groups_sha256", shard.column("groups_sha256"))


def align_tokens(docs: DataFrame, byte_level_path: str | Path, sentence_piece_path: str | Path) -> DataFrame:
    """The groups and links of every text's tokens in two vocabularies, A (byte-level) and B (SentencePiece).

    Returns ``doc_id``, the number of tokens (``n_a``, ``n_b``), groups and
    links (pairs of an A and a B token in one group), ``n_best`` (links whose
    ids are linked in as many documents as any link of that A id),
    ``count_sum`` (the documents that link the same ids, summed over the links)
    and ``groups_sha256`` of the groups written as ``a1,a2|b1;a3|b2,b3``.

    One row per input row, repeated rows and null ids included; each counts as
    a document. Null and empty texts, and texts that either vocabulary does not
    give back byte for byte, have no tokens: zeros and an empty checksum.
    """
    spark = docs.sparkSession
    files = spark.sparkContext.broadcast([Path(p).read_bytes() for p in (byte_level_path, sentence_piece_path)])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders, number = Encoders(*files.value), TaskContext.get().partitionId() << 32
        waiting, size = [], 0

        def done() -> pa.RecordBatch:
            rows = pa.Table.from_batches(waiting).combine_chunks().to_batches()
            return _shard(encoders, rows[0], number)

        for batch in batches:
            for first, last in slices(flat_bytes(batch.column(1))[1], SHARD_BYTES):
                waiting.append(batch.slice(first, last - first))
                size += waiting[-1].nbytes
                if size >= SHARD_BYTES:
                    yield done()
                    waiting, size, number = [], 0, number + 1
        if waiting:
            yield done()

    kind = docs.schema["doc_id"].dataType.simpleString()
    work = new_work_dir(spark, "aligned")
    (docs.select("doc_id", "text").mapInArrow(align, f"doc_id {kind}, {COUNTS}, {SHARD}")
     .write.option("compression", "zstd").parquet(work))
    pairs = spark.read.parquet(work).select("shard", F.posexplode("pairs").alias("at", "pair")).select("shard", "at", "pair.*")
    counts = pairs.groupBy("a", "b").agg(F.sum("docs").alias("n"))
    most = counts.groupBy("a").agg(F.max("n").alias("most"))
    found = pairs.join(counts.join(most, "a"), ["a", "b"]).select(
        "shard", "at", "n", (F.col("n") == F.col("most")).cast("long").alias("best"))
    return spark.read.parquet(work).groupBy("shard").cogroup(found.groupBy("shard")).applyInArrow(
        _scored, f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long,"
                 " groups_sha256 string")
