"""Mixing the sources of a corpus to target weights.

The words of each source are packed, document after document, into blocks of a
fixed length. The mix is a number of output shards with slots for blocks. How
many blocks of each source a shard takes is drawn at random: a multinomial draw
spreads every source's slots over the shards, so a shard's composition varies
as if its slots were drawn one by one, while the source as a whole takes
exactly its share. A slot's number within its source leads, through a
pseudorandom permutation of the source's block numbers, to its block; a new
permutation begins when all blocks are used. Slots and blocks meet by number.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from quarry.llm.arrays import flat_bytes, mix, words
from quarry.session import work_root

WORD = r"[^\x20\x09-\x0D]+"
_TASK_SLOTS = 1 << 18  # that one task makes
_BUCKETS = 4096  # parts of a source that are numbered side by side


def document_key() -> Column:
    """Tells documents apart by id and text."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def document_sizes(docs: DataFrame) -> DataFrame:
    """``key``, ``doc_id``, ``source`` and ``size`` in words; rows equal in id and text count once."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return (docs.select(document_key().alias("key"), "doc_id", "source", size.alias("size"))
            .groupBy("key", "doc_id").agg(F.min("source").alias("source"), F.max("size").alias("size")))


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most_uses: int) -> DataFrame:
    """How many words each source gives: ``source``, ``source_no``, ``source_size``, ``target``.

    Sources in code point order, null last, take the weights in turn and share
    ``share`` times all words. A target stops at ``most_uses`` times its
    source; the excess goes to the others by weight. With the sources in the
    order in which they fill up, the level of the rest after each one is known
    from running sums. One row per source is all that is ordered here.
    """
    by_name = W.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), ((F.col("source_no") - 1) % len(weights) + 1).cast("int"))
    every = W.partitionBy()
    order = W.orderBy(F.col("most") / F.col("weight"), "source_no")
    from_here = order.rowsBetween(0, W.unboundedFollowing)
    before = order.rowsBetween(W.unboundedPreceding, -1)
    level = ((F.lit(float(share)) * F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(before), F.lit(0)))
             / F.sum("weight").over(from_here))
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("source_no", F.row_number().over(by_name))
            .withColumns({"weight": weight, "most": F.col("source_size") * float(most_uses)})
            .withColumn("level", level)
            # The first source that doesn't fill up sets the level for all after it.
            .withColumn("level", F.min(F.when(F.col("most") >= F.col("weight") * F.col("level"), F.struct(
                (F.col("most") / F.col("weight")).alias("fills"), "source_no", "level"))).over(every)["level"])
            .withColumn("target", F.least("most", F.coalesce(F.col("weight") * F.col("level"), "most")))
            .select("source", "source_no", "source_size", "target"))


def pack_blocks(sizes: DataFrame, block: int) -> DataFrame:
    """Which words of which documents each block of a source holds:
    ``source_no``, ``block``, ``key``, ``first_word``, ``n_words``.

    Positions are running sums within hashed parts of a source, moved by the
    sizes of the parts before, so a large source is not numbered in one task.
    """
    parts = sizes.where(F.col("size") > 0).withColumn("hash", F.xxhash64("key")).withColumn(
        "part", F.pmod("hash", F.lit(_BUCKETS)))
    moved = parts.groupBy("source_no", "part").agg(F.sum("size").alias("part_size")).withColumn(
        "before", F.sum("part_size").over(W.partitionBy("source_no").orderBy("part")) - F.col("part_size"))
    inside = F.sum("size").over(W.partitionBy("source_no", "part").orderBy("hash", "key")) - F.col("size")
    start, end = F.col("start"), F.col("start") + F.col("size")
    number = lambda x: F.floor(x / block).cast("long")
    return (parts.withColumn("inside", inside).join(moved, ["source_no", "part"])
            .withColumn("start", F.col("before") + F.col("inside"))
            .select("source_no", "key", "start", end.alias("end"), F.explode(F.sequence(number(start), number(end - 1))).alias("block"))
            .withColumn("from", F.greatest("start", F.col("block") * block))
            .select("source_no", "block", "key", (F.col("from") - F.col("start")).alias("first_word"),
                    (F.least("end", (F.col("block") + 1) * block) - F.col("from")).alias("n_words")))


def permuted(index: np.ndarray, n: int, seed: int) -> np.ndarray:
    """Where a pseudorandom permutation of 0 .. n - 1 sends each index.

    Four Feistel rounds permute the next power of four; results outside the
    range go through them again.
    """
    half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.arange(1, 5, dtype=np.uint64) + np.uint64(seed % (1 << 64)))
    out, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        for key in keys:
            left, right = right, left ^ (mix(right + key) & mask)
        out[todo] = (left << half) | right
        todo = todo[out[todo] >= n]
    return out.astype(np.int64)


def draw_slots(sources: DataFrame, block: int, shard_slots: int, most_uses: int, seed: int) -> DataFrame:
    """The slots of all shards: ``shard``, ``place`` (their order in the shard), ``source_no``, ``block``."""
    blocks = F.ceil(F.col("source_size") / block)
    slots = F.least(most_uses * blocks, F.round(F.col("target") * blocks / F.col("source_size")).cast("long"))
    plan = (sources.where(F.col("source_size") > 0).select("source_no", blocks.alias("blocks"), slots.alias("slots"))
            .withColumn("shards", F.ceil(F.sum("slots").over(W.partitionBy()) / shard_slots)))
    # The plan is tiny and its slots are not, so their number sets the number of tasks.
    tasks = plan.select(F.ceil(F.sum("slots") / _TASK_SLOTS)).first()[0] or 1

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            if row["slots"]:
                counts = np.random.default_rng([seed, row["source_no"]]).multinomial(
                    row["slots"], np.full(row["shards"], 1 / row["shards"]))
                shard = np.flatnonzero(counts)
                first = np.cumsum(counts)[shard] - counts[shard]
                yield pa.RecordBatch.from_pydict({
                    "source_no": np.full(len(shard), row["source_no"], np.int32), "blocks": np.full(len(shard), row["blocks"]),
                    "shard": shard, "first": first, "n": counts[shard]})

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            slot = row["first"] + np.arange(row["n"])
            uses, index = slot // row["blocks"], slot % row["blocks"]
            found = np.empty(len(slot), np.int64)
            for use in np.unique(uses).tolist():
                found[uses == use] = permuted(index[uses == use], row["blocks"], hash((seed, row["source_no"], use)))
            place = mix(slot.astype(np.uint64) + np.uint64(row["source_no"] << 40)) >> np.uint64(1)
            yield pa.RecordBatch.from_pydict({
                "shard": np.full(len(slot), row["shard"]), "place": place.astype(np.int64),
                "source_no": np.full(len(slot), row["source_no"], np.int32), "block": found})

    return (plan.mapInArrow(draw, "source_no int, blocks long, shard long, first long, n long")
            .repartition(tasks, "shard", "source_no")
            .mapInArrow(fill, "shard long, place long, source_no int, block long"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most_uses: int = 2,
                block: int = 128, shard_slots: int = 4096, seed: int = 20) -> tuple[DataFrame, DataFrame]:
    """The documents with their sources' targets, and the mix.

    Documents: ``key``, ``doc_id``, ``size``, ``source_no``, ``source_size``,
    ``target``. Mix: ``shard``, ``place``, ``source_no``, ``block``, ``key``,
    ``first_word``, ``n_words``, one row for each piece of a document in a slot.

    No block, and so no word, is used more than ``most_uses`` times, and the
    same input gives the same mix. Null and empty texts have no words; a null
    source is a source. Rows equal in id and text count once.
    """
    work_root(docs.sparkSession)
    sizes = document_sizes(docs).checkpoint()
    sources = source_targets(sizes, weights, share, most_uses).checkpoint()
    known = sizes.join(sources.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).select(
        "key", "doc_id", "size", "source_no", "source_size", "target")
    slots = draw_slots(sources, block, shard_slots, most_uses, seed)
    # Slots are made from one small row per source, so Spark takes them for small too
    # and would broadcast them; they grow with the corpus.
    return known, slots.hint("merge").join(pack_blocks(known, block), ["source_no", "block"])


def words_taken(docs: DataFrame, **options) -> DataFrame:
    """What the mix takes from each document: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``."""
    known, mixed = mix_sources(docs, **options)
    taken = mixed.groupBy("key").agg(F.sum("n_words").alias("taken"))
    return known.join(taken.hint("merge"), "key", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def mixed_text(docs: DataFrame, **options) -> DataFrame:
    """The mix with its words: ``shard``, ``place``, ``doc_id``, ``source``, ``first_word``, ``n_words``, ``text``.

    Rows of one shard and place, ordered by ``part``, make up one block.
    """
    _, mixed = mix_sources(docs, **options)
    pieces = mixed.groupBy("key").agg(F.collect_list(F.struct("shard", "place", "first_word", "n_words")).alias("pieces"))
    whole = (docs.select(document_key().alias("key"), "doc_id", "source", "text").dropDuplicates(["key"])
             .join(pieces.hint("merge"), "key").select("doc_id", "source", "text", "pieces"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flat_bytes(batch.column(2))
            starts, ends, first = words(data, offsets)
            pieces = batch.column(3)
            for k in range(len(batch)):
                rows = pieces[k].as_py()
                at = [first[k] + r["first_word"] for r in rows]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[c] for r in rows], pa.int64()) for c in ("shard", "place")]
                    + [batch.column(0).take(pa.array([k] * len(rows))), batch.column(1).take(pa.array([k] * len(rows)))]
                    + [pa.array([r[c] for r in rows], pa.int64()) for c in ("first_word", "n_words")]
                    + [pa.array([data[starts[a]:ends[a + r["n_words"] - 1]].tobytes().decode()
                                 for a, r in zip(at, rows, strict=True)], pa.string())],
                    ["shard", "place", "doc_id", "source", "first_word", "n_words", "text"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return whole.mapInArrow(cut, (f"shard long, place long, doc_id {kind}, source string, "
                                  "first_word long, n_words long, text string"))
