"""The trie of conversations that start alike, and what storing shared turns once would save.

Every distinct run of first turns is a node. Conversations are sorted by the
checksums of their turns, so that those below a node stand together, and cut
into shards of bounded size. A shard's part of the trie is written as balanced
parentheses: where a node's parenthesis closes, its subtree ends, and running
totals in the order of the nodes give what the subtree holds.

A node may go on in the next shard only if it lies on the path to a shard's
first or last conversation. Such nodes are added up over the shards, and what
two neighbouring shards both counted is taken off again.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from quarry.llm.parentheses import Parentheses
from quarry.session import new_work_dir

SHARD_TURNS = 1 << 20
DIGEST = 16  # bytes of a turn's checksum
SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")

NODE = ("key binary, parent_key binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long,"
        " n_leaves long, saved_tokens long, ends_sha256 string")
#: ``ends`` are the joined ids of conversations that end at an unfinished node; the others describe the shard itself.
SHARD = NODE + ", ends string, first_end long, first binary, first_id long, last binary, last_sizes array<int>"


def _conversations(turns: DataFrame) -> DataFrame:
    """``conv_id`` and its ``turns`` in order: their checksums and sizes in code points."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    return (turns.where("conv_id is not null")
            .select(F.col("conv_id").cast("long"), F.struct("turn", role.alias("role"), digest.alias("digest"),
                                                            F.length(text).alias("size")).alias("turn"))
            .groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
            .select("conv_id", F.transform("turns", lambda t: F.struct(t.digest.alias("digest"), t.size.alias("size"))).alias("turns")))


def with_shared_openings(turns: DataFrame, family: int = 100, most: int = 5) -> DataFrame:
    """Conversations whose first 0 to ``most`` turns are those of their family's first conversation.

    A family are the ids from a multiple of ``family`` on. How many turns are
    exchanged depends on a checksum of the id; a missing or shorter first
    conversation gives what it has.
    """
    own = _conversations(turns)
    opening = own.where(F.col("conv_id") % family == 0).select(F.col("conv_id").alias("head"), F.slice("turns", 1, most).alias("opening"))
    n = (F.crc32(F.col("conv_id").cast("string").cast("binary")) % (most + 1)).cast("int")
    none = F.array().cast(own.schema["turns"].dataType)
    given = F.slice(F.coalesce("opening", none), F.lit(1), n)
    return (own.withColumn("head", F.col("conv_id") - F.col("conv_id") % family).join(opening, "head", "left")
            .select("conv_id", F.concat(given, F.slice("turns", n + 1, F.greatest(F.size("turns"), F.lit(1)))).alias("turns")))


def _least_of_ranges(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The least value of each range, from tables of the least of 1, 2, 4, ... values in a row."""
    out, width = np.empty(len(low), values.dtype), 1
    height = np.frexp((high - low).astype(float))[1] - 1
    for k in range(int(height.max(initial=-1)) + 1):
        own = np.flatnonzero(height == k)
        out[own] = np.minimum(values[low[own]], values[high[own] - width])
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return out


def _keys(path: bytes) -> list[bytes]:
    """A short name for the node at each depth of a path."""
    name = blake2b(digest_size=DIGEST)
    out = [name.digest()]
    for k in range(0, len(path), DIGEST):
        name.update(path[k:k + DIGEST])
        out.append(name.digest())
    return out


def _shared(paths: np.ndarray, starts: np.ndarray, depths: np.ndarray) -> np.ndarray:
    """How many turns each conversation has in common with the one before; -1 for the first."""
    out = np.zeros(len(depths), np.int64)
    active, k = np.arange(1, len(depths)), 0
    while len(active := active[np.minimum(depths[active], depths[active - 1]) > k]):
        active = active[(paths[starts[active] + k] == paths[starts[active - 1] + k]).all(axis=1)]
        k += 1
        out[active] = k
    out[0] = -1
    return out


def _shard(rows: pa.RecordBatch) -> pa.RecordBatch:
    """All nodes of some sorted conversations, and a last row that describes their first and last one."""
    ids, path = rows.column(0).to_numpy(), rows.column(1)
    joined = b"".join(path.to_pylist())
    paths = np.frombuffer(joined, np.uint64).reshape(-1, 2)
    depths = rows.column(2).value_lengths().to_numpy().astype(np.int64)
    starts = np.cumsum(depths) - depths
    sizes = rows.column(2).flatten().to_numpy().astype(np.int64)
    shared = _shared(paths, starts, depths)

    # Each conversation closes what it doesn't share with the one before, then opens its own turns.
    counts = np.zeros(2 * len(ids) + 1, np.int64)
    counts[1:-1:2] = opened = depths - shared
    counts[2:-1:2], counts[-1] = depths[:-1] - shared[1:], depths[-1] + 1
    tree = Parentheses(np.repeat(np.resize(np.array([-1, 1], np.int8), len(counts)), counts))
    n = len(tree.opens)
    at = np.arange(n)
    end = at + (tree.closes() - tree.opens + 1) // 2  # the first node after each subtree
    row = np.repeat(np.arange(len(ids)), opened)
    depth = (shared + 1)[row] + at - (np.cumsum(opened) - opened)[row]
    size = np.zeros(n, np.int64)
    size[depth > 0] = sizes[(starts[row] + depth - 1)[depth > 0]]
    order = np.argsort(depth * n + at)
    parent = np.where(depth > 0, order[np.searchsorted((depth * n + at)[order], (depth - 1) * n + at) - 1], -1)

    below = lambda values: (total := np.concatenate(([0], np.cumsum(values))))[end] - total[at]
    last_node = np.cumsum(opened) - 1  # where each conversation ends
    n_ends = np.bincount(last_node, minlength=n)
    first_row = np.cumsum(n_ends) - n_ends
    n_convs = below(n_ends)
    conv = _least_of_ranges(ids, first_row, first_row + n_convs)

    key: dict[int, bytes] = {}
    for k, node in ((0, int(depths[0])), (len(ids) - 1, n - 1)):
        names = _keys(joined[DIGEST * starts[k]:DIGEST * (starts[k] + depths[k])])
        while node >= 0 and node not in key:
            key[node] = names[depth[node]]
            node = int(parent[node])
    texts = list(map(str, ids.tolist()))
    ends = [",".join(texts[a:a + m]) for a, m in zip(first_row.tolist(), n_ends.tolist(), strict=True)]
    unfinished = np.isin(at, list(key))
    nullable = lambda values, known, kind: pa.array(values, kind, mask=~np.append(known, False))
    extra = lambda values: np.append(values, 0)
    named = lambda nodes: pa.array([key.get(k) for k in nodes.tolist()] + [None], pa.binary())
    only_last = lambda value, kind: pa.array([None] * n + [value], kind)
    true = np.ones(n, bool)
    columns = {
        "key": named(at), "parent_key": named(parent), "depth": nullable(extra(depth), true, pa.int64()),
        "conv_id": nullable(extra(conv), true, pa.int64()),
        "parent_conv_id": nullable(extra(conv[parent]), depth > 0, pa.int64()),
        "n_convs": nullable(extra(n_convs), true, pa.int64()),
        "n_children": nullable(extra(np.bincount(parent[1:], minlength=n)), true, pa.int64()),
        "n_leaves": nullable(extra(below(end == at + 1)), true, pa.int64()),
        "saved_tokens": nullable(extra(below((n_convs - 1) * size)), true, pa.int64()),
        "ends_sha256": pa.array([None if k in key else sha256(e.encode()).hexdigest() for k, e in enumerate(ends)] + [None], pa.string()),
        "ends": pa.array([e if k in key and e else None for k, e in enumerate(ends)] + [None], pa.string()),
        "first_end": nullable(extra(ids[np.minimum(first_row, len(ids) - 1)]), unfinished & (n_ends > 0), pa.int64()),
        "first": only_last(path[0].as_py(), pa.binary()), "first_id": only_last(int(ids[0]), pa.int64()),
        "last": only_last(path[-1].as_py(), pa.binary()),
        "last_sizes": only_last(rows.column(2)[-1].as_py(), pa.list_(pa.int32()))}
    return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting, size = [], 0
    for batch in batches:
        waiting.append(batch)
        size += len(batch) + len(batch.column(2).flatten())
        if size >= SHARD_TURNS:
            yield _shard(pa.Table.from_batches(waiting).combine_chunks().to_batches()[0])
            waiting, size = [], 0
    if size:
        yield _shard(pa.Table.from_batches(waiting).combine_chunks().to_batches()[0])


def _counted_twice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What to add to the nodes that a shard shares with the next one."""
    for batch in batches:
        for last, sizes, following in zip(*(batch.column(k).to_pylist() for k in range(3)), strict=True):
            common = 0
            while last[common:common + DIGEST] == following[common:common + DIGEST] != b"":
                common += DIGEST
            depth = common // DIGEST
            sizes = np.array([0, *sizes[:depth]], np.int64)
            at_end = int(common == len(last))  # the shard took its last node for a leaf
            yield pa.RecordBatch.from_arrays(
                [pa.array(_keys(last[:common]), pa.binary()), pa.array(np.zeros(depth + 1, np.int64)),
                 pa.array([-1] * depth + [0], pa.int64()), pa.array(np.full(depth + 1, -at_end)),
                 pa.array(np.cumsum(sizes[::-1])[::-1])], ["key", *SUMS])


def _joined_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The checksum of each node's ids; its parts come in order, and only one is held at a time."""
    key = digest = None
    done = lambda: pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([digest.hexdigest()])], ["key", "ends_sha256"])
    for batch in batches:
        for own, part in zip(batch.column("key"), batch.column("ends"), strict=True):
            if own.as_py() == key:
                digest.update(b",")
            else:
                if digest:
                    yield done()
                key, digest = own.as_py(), sha256()
            digest.update(part.as_py().encode())
    if digest:
        yield done()


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """The nodes of the trie of conversations: ``conv_id`` and ``turns``, an array of ``digest`` (hex) and ``size``.

    Per node, from the root (``depth`` 0) on: ``conv_id``, the smallest id of
    the conversations that start with it; ``parent_conv_id``, its parent's
    (null for the root); ``n_convs``, how many start with it; ``n_children``;
    ``n_leaves`` in its subtree, itself included; ``saved_tokens``, the code
    points that the subtree would not have to store again; and ``ends_sha256``
    of the ascending ids of the conversations that end there, joined by commas.
    Ids must be unique. Conversations without turns end at the root; without
    conversations there are no nodes.
    """
    spark = conversations.sparkSession
    rows, shards = new_work_dir(spark, "conversations"), new_work_dir(spark, "trie")
    (conversations.select("conv_id", F.unhex(F.array_join("turns.digest", "")).alias("path"), F.col("turns.size").alias("sizes"))
     .write.parquet(rows))
    (spark.read.parquet(rows).repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
     .mapInArrow(_shards, SHARD).write.parquet(shards))
    found = spark.read.parquet(shards)

    edges = found.where("first is not null")
    following = F.lead("first").over(W.orderBy("first", "first_id"))  # one row for each shard of a million turns
    twice = (edges.select("last", "last_sizes", following.alias("following")).where("following is not null")
             .mapInArrow(_counted_twice, "key binary, " + ", ".join(f"{c} long" for c in SUMS)))
    parts = found.where("key is not null").select("key", "parent_key", "depth", "conv_id", *SUMS)
    sums = parts.unionByName(twice, allowMissingColumns=True).groupBy("key").agg(
        F.max("parent_key").alias("parent_key"), F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        *(F.sum(c).alias(c) for c in SUMS))
    ends = (found.where("ends is not null").select("key", "first_end", "ends").repartition("key")
            .sortWithinPartitions("key", "first_end").mapInArrow(_joined_ends, "key binary, ends_sha256 string"))
    merged = sums.join(ends, "key", "left").checkpoint()

    columns: list[str | Column] = ["conv_id", "depth", "parent_conv_id", *SUMS[:3], "saved_tokens",
                                   F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")]
    finished = found.where("depth is not null and key is null")
    below = (finished.where("parent_key is not null").drop("parent_conv_id").select(*merged.columns)
             .unionByName(merged.where("parent_key is not null")))
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    return (finished.where("parent_key is null").select(columns)
            .unionByName(merged.where("parent_key is null").withColumn("parent_conv_id", F.lit(None).cast("long")).select(columns))
            .unionByName(below.join(parents, "parent_key").select(columns)))


def shared_openings_trie(turns: DataFrame) -> DataFrame:
    """The trie of the conversations of ``conv_id``, ``turn``, ``role`` and ``text`` once families share their openings.

    Turns are ordered by ``turn`` (null first), then role and a checksum of
    their text, so repeated rows count as turns. A null role or text is empty;
    rows without a ``conv_id`` belong to no conversation. One conversation must
    fit in a task's memory.
    """
    return prefix_trie(with_shared_openings(turns))
