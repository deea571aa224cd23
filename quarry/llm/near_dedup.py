"""Groups of near-duplicate documents, by MinHash signatures and a multi-index Hamming join.

A document's signature has one 16-bit symbol per hash function; two documents
differ in a symbol about as often as their shingle sets are unlike. Signatures
are split into chunks. If two differ in fewer than twice as many symbols as
there are chunks, then by the pigeonhole principle some chunk differs in one
symbol at most; so every chunk is indexed once for each symbol left out, and
all pairs under that distance meet in at least one key.

Documents with equal shingle sets are one node. Every node is first compared
with the smallest ones that it shares keys with, then, where several groups are
left in a key, with a few others in turn. Nodes that still share a key with another group are
compared by their rarest shingles: two sets that are alike share one of so few
of them that texts with a common passage seldom meet. All links are confirmed
on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.arrays import SpanHash, flat_bytes, lower_ascii, mix, slices
from quarry.llm.components import components
from quarry.llm.repeated_windows import Units
from quarry.llm.stored import stored

SYMBOLS = 64
PIVOTS = 2           # further turns of comparing groups by a few nodes before rare shingles are used
PARTNERS = 3         # nodes that each is compared with in a turn
COUNTERS = 1 << 20   # for how common shingles are; a shared counter only makes one look more common
PARITIES = ("odd_0", "odd_1", "odd_2", "odd_3")
MOST_MISSED = 2e-5  # the chance that the signatures of a pair just alike enough differ too much
_FACTORS = mix(np.arange(101, 101 + SYMBOLS, dtype=np.uint64)) | np.uint64(1)


def chunks_for(percent: int) -> int:
    """The fewest chunks with which pairs that share ``percent`` of their union are found.

    All pairs that differ in fewer than twice as many symbols meet in a key.
    """
    unlike = 1 - percent / 100
    missed = lambda chunks: sum(comb(SYMBOLS, k) * unlike ** k * (1 - unlike) ** (SYMBOLS - k)
                                for k in range(2 * chunks, SYMBOLS + 1))
    return next((n for n in range(1, SYMBOLS // 2) if missed(n) <= MOST_MISSED), SYMBOLS // 2)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The ascending hashes of each text's distinct shingles of ``size`` words, lower-cased over A-Z.

    A text with fewer words has one shingle of all its words, one without words has none.
    """
    all_bytes, all_offsets = flat_bytes(texts)
    for first, last in slices(all_offsets, 4 << 20):
        base = all_offsets[first]
        units = Units.of_words(lower_ascii(all_bytes[base:all_offsets[last]]), all_offsets[first:last + 1] - base)
        spans = SpanHash(units.data)
        whole = spans(units.starts[:max(0, len(units.starts) - size + 1)], units.ends[size - 1:])
        for a, b in zip(units.first[:-1].tolist(), units.first[1:].tolist(), strict=True):
            if b - a >= size:
                yield np.unique(whole[a:b - size + 1])
            else:
                yield spans(units.starts[a:a + 1], units.ends[b - 1:b]) if b > a else whole[:0]


def signature(shingles: np.ndarray) -> np.ndarray:
    least = np.full(SYMBOLS, np.iinfo(np.uint64).max, np.uint64)
    for k in range(0, len(shingles), 2048):
        np.minimum(least, (shingles[None, k:k + 2048] * _FACTORS[:, None]).min(axis=1), out=least)
    return (mix(least) >> np.uint64(48)).astype(np.uint16)


def _sketches(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id``, ``text_hash``, ``n_shingles``, ``node`` (one for each distinct set; null without words), ``signature``."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, nodes, signatures = [], [], []
            for shingles in shingle_sets(batch.column(2), size):
                n.append(len(shingles))
                nodes.append(int(mix(np.sum(mix(shingles), keepdims=True))[0].astype(np.int64)) if n[-1] else None)
                signatures.append(signature(shingles).tobytes() if n[-1] else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(n, pa.int64()), pa.array(nodes, pa.int64()),
                 pa.array(signatures, pa.binary())], ["doc_id", "text_hash", "n_shingles", "node", "signature"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        sketch, f"doc_id {kind}, text_hash long, n_shingles long, node long, signature binary")


def _texts(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node`` and ``text``: a text for each of the nodes."""
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    return (rows.join(nodes.select("node", "doc_id", "text_hash"), ["doc_id", "text_hash"])
            .dropDuplicates(["node"]).select("node", "text"))


def _index(nodes: DataFrame, chunks: int) -> DataFrame:
    """``key`` and ``node``: every chunk of every signature with each of its symbols left out."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            symbols = np.frombuffer(b"".join(s.as_py() for s in batch.column(1)), np.uint16).reshape(-1, SYMBOLS)
            at = np.arange(SYMBOLS, dtype=np.uint64)
            spread = mix((symbols.astype(np.uint64) << np.uint64(8)) | at)
            cuts = np.linspace(0, SYMBOLS, chunks + 1).astype(int)
            whole = np.repeat(np.add.reduceat(spread, cuts[:-1], axis=1), np.diff(cuts), axis=1)
            keys = mix((whole - spread) ^ mix(at + np.uint64(1)))  # the sum without the symbol left out
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.ravel().view(np.int64)), pa.array(np.repeat(batch.column(0).to_numpy(), SYMBOLS))],
                ["key", "node"])

    return nodes.select("node", "signature").mapInArrow(index, "key long, node long")


def _confirmed(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The ``a``-``b`` pairs that are alike, by signature distance first and then on their full sets."""
    distance = 2 * chunks_for(percent) - 1

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(s.as_py() for s in batch.column(c)), np.uint16).reshape(-1, SYMBOLS)
                    for c in ("x", "y"))
            yield batch.select(["a", "b"]).filter(pa.array((x != y).sum(axis=1) <= distance))

    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(shingle_sets(batch.column("x"), size), shingle_sets(batch.column("y"), size), strict=True):
                both = np.sort(np.concatenate((x, y)))
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    def beside(rows: DataFrame, values: DataFrame, value: str) -> DataFrame:
        side = lambda key, name: values.select(F.col("node").alias(key), F.col(value).alias(name))
        return rows.join(side("a", "x"), "a").join(side("b", "y"), "b").select("a", "b", "x", "y")

    close = stored(beside(pairs, nodes, "signature").mapInArrow(near, "a long, b long"))
    wanted = close.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    return stored(beside(close, _texts(docs, nodes.join(wanted, "node")), "text").mapInArrow(alike, "a long, b long"))


def near_duplicates(docs: DataFrame, percent: int = 85, size: int = 5) -> DataFrame:
    """The group of every document: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.

    Documents are linked if their shingle sets share at least ``percent`` of
    their union; ``component_id`` is the smallest id that links lead to, and
    ``kept`` marks the document that has it. Null texts and texts without
    words are linked with nothing. Rows without an id have no component and
    are kept; rows that share an id and text are kept or not together.
    """
    return _grouped(docs, percent, size).drop("text_hash")


def _grouped(docs: DataFrame, percent: int, size: int) -> DataFrame:
    """The rows of :func:`near_duplicates` with a hash of their text."""
    rows = stored(_sketches(docs, size))
    nodes = stored(rows.where("node is not null and doc_id is not null").groupBy("node", "signature", "n_shingles")
                   .agg(F.min(F.struct("doc_id", "text_hash")).alias("first")).select("*", "first.*").drop("first"))
    index = _index(nodes, chunks_for(percent))
    shared = index.groupBy("key").agg(F.min("node").alias("least"), F.max("node").alias("most")).where("least < most")
    members = stored(index.join(shared.select("key", "least"), "key"))
    confirm = lambda pairs: _confirmed(pairs, nodes, docs, size, percent)
    roots = components(confirm(_first_partners(members.where("node != least").select("node", F.struct("least").alias("partner")), "least")))
    apart = _several_groups(_with_roots(members.select("key", "node"), roots), "key")
    for turn in range(PIVOTS + 1):
        apart = stored(apart)
        if apart.isEmpty():
            break
        links = confirm(_with_pivot(apart, turn) if turn < PIVOTS else _by_rare_shingles(apart, nodes, docs, size, percent))
        if links.isEmpty():
            continue
        # Groups that are linked now take the smallest of their roots.
        moved = components(_between_groups(links, apart)).select(F.col("node").alias("root"), F.col("root").alias("onto"))
        onto = lambda r: r.join(moved, "root", "left").select(*(c for c in r.columns if c != "root"), F.coalesce("onto", "root").alias("root"))
        met = _with_roots(apart.select("node").distinct(), roots)  # also nodes that no link has reached yet
        roots = stored(onto(roots.unionByName(met.join(roots, "node", "left_anti").select("node", "root"))))
        apart = _several_groups(onto(apart), "key")
    found = _with_roots(rows, roots)
    smallest = found.where("doc_id is not null and root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return (found.join(smallest, "root", "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .select("doc_id", "text_hash", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))


def _with_roots(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return rows.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))


def _several_groups(rows: DataFrame, key: str) -> DataFrame:
    """The rows whose key holds more than one group."""
    several = rows.groupBy(key).agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select(key)
    return rows.join(several, key)


def _between_groups(links: DataFrame, members: DataFrame) -> DataFrame:
    root = members.select("node", "root").distinct()
    side = lambda name: root.select(F.col("node").alias(name), F.col("root").alias(f"root_{name}"))
    return (links.join(side("a"), "a").join(side("b"), "b").select(F.col("root_a").alias("a"), F.col("root_b").alias("b"))
            .where("a != b").distinct())


def _with_pivot(apart: DataFrame, turn: int) -> DataFrame:
    """Each node with a few of other groups that it shares a key with; others each turn.

    Every key names one node by a hash, and a node takes the first of those its keys name, so many take the same.
    """
    pivots = apart.groupBy("key").agg(F.min(F.struct(F.xxhash64("node", F.lit(turn)), "node", "root")).alias("pivot"))
    return _first_partners(apart.join(pivots, "key").where("root != pivot.root").select("node", F.col("pivot").alias("partner")), "node")


def _first_partners(pairs: DataFrame, name: str) -> DataFrame:
    """The pairs of each ``node`` with its first partners; it has no more of them than keys."""
    found = pairs.groupBy("node").agg(F.sort_array(F.collect_set("partner")).alias("partners"))
    other = F.col(f"partner.{name}")
    return (found.select("node", F.explode(F.slice("partners", 1, PARTNERS)).alias("partner"))
            .select(F.least("node", other).alias("a"), F.greatest("node", other).alias("b")).distinct())


def _by_rare_shingles(apart: DataFrame, nodes: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """All pairs of different groups that may be alike, judged by the rarest shingles of each set.

    If two sets of a and b shingles are alike, each shares ``percent`` of its
    own size with the other. Whatever the order, they must then meet in one of
    the first shingles that are left once this share is set aside, and there
    enough must follow in both. Rare ones come first, so few sets meet.
    """
    spark = docs.sparkSession
    owners = apart.select("node", "root").distinct()
    texts = stored(_texts(docs, nodes.join(owners, "node", "left_semi")).join(owners, "node").select("node", "root", "text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for shingles in shingle_sets(batch.column(0), size):
                n += np.bincount(shingles % np.uint64(COUNTERS), minlength=COUNTERS)
        some = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(n[some])], ["counter", "n"])

    counted = texts.select("text").mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    common = np.zeros(COUNTERS, np.int64)
    common[counted.column(0).to_numpy()] = counted.column(1).to_numpy()
    common = spark.sparkContext.broadcast(np.minimum(common, np.iinfo(np.int32).max).astype(np.int32))

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(batch.column("text"), size)
            for node, root, shingles in zip(batch.column("node").to_pylist(), batch.column("root").to_pylist(), sets, strict=True):
                n = len(shingles)
                first = n + (-percent * n) // 100 + 1
                order = np.lexsort((shingles, common.value[shingles % np.uint64(COUNTERS)]))[:first]
                of_node = [np.full(len(order), x) for x in (node, root, n, *parities(shingles))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (shingles[order].view(np.int64), n - np.arange(len(order)), *of_node)],
                    ["shingle", "rest", "node", "root", "n", *PARITIES])

    columns = ", ".join(f"{c} long" for c in ("shingle", "rest", "node", "root", "n", *PARITIES))
    held = stored(_several_groups(texts.mapInArrow(rarest, columns), "shingle"))
    return _meeting(held, percent).distinct()


def parities(shingles: np.ndarray) -> np.ndarray:
    """Whether each of 256 parts of the hash range holds an odd number of the shingles, as bits of four numbers.

    Each shingle that only one of two sets has changes one bit, so sets differ in at least as many shingles as bits.
    """
    odd = np.bincount((shingles >> np.uint64(56)).astype(np.int64), minlength=256) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _meeting(held: DataFrame, percent: int) -> DataFrame:
    """Nodes ``a`` and ``b`` of different groups for each rare shingle they share, unless sizes,
    places or parities show that they are not alike."""
    # Most nodes of a shingle may be of one group; only the others look for partners.
    main = (held.groupBy("shingle", "root").count().groupBy("shingle")
            .agg(F.max(F.struct("count", "root")).alias("main")).select("shingle", F.col("main.root").alias("main")))
    others = held.join(main, "shingle").where("root != main").select(
        "shingle", F.col("node").alias("a"), F.col("root").alias("root_a"), F.col("n").alias("n_a"), F.col("rest").alias("rest_a"), "main",
        *(F.col(c).alias(f"{c}_a") for c in PARITIES))
    sizes = F.col("n_a") + F.col("n")
    unlike = sum(F.bit_count(F.col(c).bitwiseXOR(F.col(f"{c}_a"))) for c in PARITIES)
    alike = ((100 + percent) * F.least("rest_a", "rest") >= percent * sizes) & ((100 + percent) * unlike <= (100 - percent) * sizes)
    once = (F.col("root") == F.col("main")) | (F.col("a") < F.col("node"))
    return (others.withColumnRenamed("shingle", "same").join(held, (F.col("same") == F.col("shingle")) & (F.col("root") != F.col("root_a")) & once & alike)
            .select(F.least("a", "node").alias("a"), F.greatest("a", "node").alias("b")))


def drop_near_duplicates(docs: DataFrame, percent: int = 85, size: int = 5) -> DataFrame:
    """One document of each group of near-duplicates, unchanged.

    Rows are dropped by id and text, so another text with the same id stays.
    Rows without an id stay, and rows equal in id and text stay or go together.
    """
    dropped = _grouped(docs, percent, size).where(~F.col("kept")).select(F.col("doc_id").alias("id"), "text_hash").distinct()
    return docs.join(dropped, (docs["doc_id"] == dropped["id"]) & (F.xxhash64(docs["text"]) == dropped["text_hash"]), "left_anti")
