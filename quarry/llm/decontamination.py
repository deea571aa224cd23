"""Finding benchmark passages in documents by training suffix arrays.

The documents of a task are a shard: a suffix array over their words is built
in memory, and every suffix of the benchmark's items is looked up in it by
binary search. Neighbouring hits join into the longest verbatim matches.
Words that no item uses end a match, so they part the shard's text, and
stretches too short for a match are left out of the array.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.arrays import SpanHash, byte_table, flat_bytes, lower_ascii, ranges, runs, slices, words
from quarry.llm.suffix_array import suffix_array

WORD_BYTES = byte_table(b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)))
_BLOCK_BYTES = 4 << 20   # of benchmark text that is looked up at a time
_SHARD_BYTES = 3 << 20   # of documents in one suffix array


def _coded(texts: list[bytes] | None, data=None, offsets=None):
    """Hashes of all words of some texts, and the offsets of the texts among them."""
    if texts is not None:
        data = np.frombuffer(b"".join(texts), np.uint8)
        offsets = np.concatenate(([0], np.cumsum([len(t) for t in texts]))).astype(np.int64)
    data = lower_ascii(data)
    starts, ends, first = words(data, offsets, WORD_BYTES)
    return SpanHash(data)(starts, ends), first


@dataclass(frozen=True)
class ItemBlock:
    """Some items of a benchmark, their words numbered from 1."""

    names: list[str]
    vocabulary: np.ndarray  # ascending word hashes
    windows: np.ndarray     # one row of word numbers for each suffix to look up; 0 behind a short item
    item: np.ndarray        # the item of each window
    place: np.ndarray       # where in the item it starts

    @classmethod
    def of(cls, names: list[str], texts: list[bytes], window: int) -> ItemBlock:
        hashes, first = _coded(texts)
        vocabulary, codes = np.unique(hashes, return_inverse=True)
        sizes = np.diff(first)
        n = np.where(sizes >= window, sizes - window + 1, np.minimum(sizes, 1))
        item = np.repeat(np.arange(len(names)), n)
        start = ranges(first[:-1], n)
        at = start[:, None] + np.arange(window)
        inside = at < first[1:][item][:, None]
        codes = np.append(codes + 1, 0)
        return cls(names, vocabulary, np.where(inside, codes[np.minimum(at, len(codes) - 1)], 0), item, start - first[item])

    def matches(self, hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """(item, place in it, word of the shard, number of words) of every longest match."""
        if not len(self.item) or not len(hashes):
            return np.zeros((0, 4), np.int64)
        lengths = np.count_nonzero(self.windows, axis=1)
        n_docs = len(first) - 1
        found = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        # An end mark behind every document.
        codes = np.zeros(len(hashes) + n_docs, np.int64)
        doc = np.repeat(np.arange(n_docs), np.diff(first))
        codes[np.arange(len(hashes)) + doc] = np.where(self.vocabulary[found] == hashes, found + 1, 0)
        starts, ends = runs(codes > 0, np.array([0, len(codes)]))
        short = ends - starts < lengths.min()
        codes[ranges(starts[short], (ends - starts)[short])] = 0
        starts, ends = starts[~short], ends[~short]
        left = np.zeros(len(codes), np.int64)
        at = ranges(starts, ends - starts)
        left[at] = np.repeat(ends, ends - starts) - at
        width = np.uint64(len(self.vocabulary).bit_length())
        keys = (codes.astype(np.uint64) << width) | np.append(codes[1:], 0).astype(np.uint64)
        keys[codes == 0] = 0
        order = suffix_array(keys, 2, left)
        low, high = self._search(codes, order, False), self._search(codes, order, True)
        n = high - low
        query = np.repeat(np.arange(len(n)), n)
        word = order[ranges(low, n)]
        if not len(word):
            return np.zeros((0, 4), np.int64)
        # Hits one word apart in both texts belong to one match.
        slope = word - self.place[query]
        by = np.lexsort((word, slope, self.item[query]))
        query, word, slope = query[by], word[by], slope[by]
        item = self.item[query]
        new = np.concatenate(([True], (item[1:] != item[:-1]) | (slope[1:] != slope[:-1]) | (word[1:] != word[:-1] + 1)))
        begin = np.flatnonzero(new[:len(word)])
        last = np.append(begin[1:], len(word)) - 1
        doc_of = np.searchsorted(first[1:] + np.arange(1, n_docs + 1), word[begin], "right")
        return np.column_stack((item[begin], self.place[query[begin]], word[begin] - doc_of,
                                word[last] - word[begin] + lengths[query[last]]))

    def _search(self, codes: np.ndarray, order: np.ndarray, behind: bool) -> np.ndarray:
        """For each window, the first suffix that is not smaller, or the first that is larger."""
        low, high = np.zeros(len(self.windows), np.int64), np.full(len(self.windows), len(order))
        across = np.arange(self.windows.shape[1])
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            wanted = self.windows[open_]
            there = codes[np.minimum(order[middle][:, None] + across, len(codes) - 1)]
            differ = np.where(wanted > 0, there - wanted, 0)
            sign = np.take_along_axis(differ, np.argmax(differ != 0, axis=1)[:, None], 1)[:, 0]
            right = (sign < 0) | (behind & (sign == 0))
            low[open_[right]] = middle[right] + 1
            high[open_[~right]] = middle[~right]
        return low


def _blocks(benchmark: DataFrame, window: int) -> list:
    """The benchmark as broadcast blocks of bounded size, read one after another."""
    context, out, names, texts, size = benchmark.sparkSession.sparkContext, [], [], [], 0
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("null")), F.coalesce("text", F.lit("")))
    for name, text in items.toLocalIterator():
        names.append(name)
        texts.append(text.encode())
        size += len(texts[-1])
        if size >= _BLOCK_BYTES:
            out.append(context.broadcast(ItemBlock.of(names, texts, window)))
            names, texts, size = [], [], 0
    return [*out, context.broadcast(ItemBlock.of(names, texts, window))] if names else out


def _matched(blocks: list, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, list]]:
    """For each shard of a batch: its first row, words and hit words by document, and
    (document, item, place in the item, word, number of words) of all matches."""
    all_bytes, all_offsets = flat_bytes(texts)
    for a, b in slices(all_offsets, _SHARD_BYTES):
        hashes, first = _coded(None, all_bytes[all_offsets[a]:all_offsets[b]], all_offsets[a:b + 1] - all_offsets[a])
        covered, matches = np.zeros(len(hashes) + 1, np.int64), []
        for block in blocks:
            found = block.value.matches(hashes, first)
            np.add.at(covered, found[:, 2], 1)
            np.add.at(covered, found[:, 2] + found[:, 3], -1)
            docs = np.searchsorted(first, found[:, 2], "right") - 1
            matches += [(int(d), block.value.names[i], p, w - int(first[d]), n)
                        for d, (i, p, w, n) in zip(docs, found.tolist(), strict=True)]
        hit = np.concatenate(([0], np.cumsum(np.cumsum(covered[:-1]) > 0)))
        yield a, np.diff(first), np.diff(hit[first]), matches


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Where documents hold ``window`` or more words in a row of a benchmark item.

    Words are runs of letters and digits, lower-cased over A-Z; all other
    characters beyond ASCII count as letters. An item with fewer words is
    looked for as a whole. Returns one row per input row: ``doc_id``,
    ``n_words``, ``n_hit`` (words inside any match) and ``matches``, a list of
    the longest matches with ``item_id`` (as text), ``item_word``, ``doc_word``
    and ``n_words``. Null texts have no words, null item ids read "null", and
    an empty benchmark matches nothing.
    """
    blocks = _blocks(benchmark, window)
    match = pa.struct([("item_id", pa.string()), ("item_word", pa.int64()), ("doc_word", pa.int64()), ("n_words", pa.int64())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, n_words, n_hit, found in _matched(blocks, batch.column(1)):
                rows: list[list[dict]] = [[] for _ in n_words]
                for d, item, item_word, doc_word, n in found:
                    rows[d].append({"item_id": item, "item_word": item_word, "doc_word": doc_word, "n_words": n})
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, len(rows)), pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()),
                     pa.array(rows, pa.list_(match))], ["doc_id", "n_words", "n_hit", "matches"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        find, f"doc_id {kind}, n_words long, n_hit long, "
              "matches array<struct<item_id:string,item_word:long,doc_word:long,n_words:long>>")


def contamination_report(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """:func:`find_passages` in short: ``doc_id``, ``n_words``, ``n_hit``, ``n_items``,
    ``items_sha256`` (of the sorted item ids) and ``contaminated``."""
    items = F.array_sort(F.array_distinct("matches.item_id"))
    return find_passages(docs, benchmark, window).select(
        "doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents without a benchmark passage, unchanged."""
    blocks = _blocks(benchmark, window)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hit = [n_hit for _, _, n_hit, _ in _matched(blocks, batch.column("text"))]
            yield batch.filter(pa.array(np.concatenate(hit) == 0)) if hit else batch

    return docs.mapInArrow(keep, docs.schema)
