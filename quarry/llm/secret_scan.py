"""Finding credentials in documents.

Three plain rules find secrets of a known form. A character network then
judges every other candidate, a long run of key-like characters with a digit or
any value that follows a name and a separator, from its characters and those
around it. The network learns from the rules'
findings as positive examples and from other long tokens as negative ones; its
probabilities are calibrated on held-out findings and its threshold is the
highest that keeps the required recall.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.arrays import byte_table, flat_bytes, runs, slices
from quarry.llm.char_network import CharNetwork
from quarry.session import work_root

KINDS = ("assign", "access", "hex", "learned")

_ASSIGN = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I)
_ASSIGN_NAMES = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
_ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
_VALUE = re.compile(rb"""[:=]{1,2}>?[\x20\t]*["'`]?([^\s"'`,;<>(){}\[\]:=][^\s"'`,;<>(){}\[\]]{5,})""")
_NAME_END = re.compile(rb"""[A-Za-z0-9_\x80-\xff]["'`]?[\x20\t]*\Z""")
_DIGIT = byte_table(b"0123456789")
_HEX = byte_table(b"0123456789abcdef")
_TOKEN = byte_table(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-")
_BEFORE, _WIDTH = 24, 64
BLOCK_ROWS = 8192  # windows that a network learns from in one go

FINDING = "doc_id {kind}, row_key string, kind int, start long, end long, found boolean, window binary"


def _findings(data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, int, int, int]]:
    """(text, kind, start, end, start of the secret value) of what the rules find and of the
    other candidates, in bytes."""
    found, named = [], []
    starts, ends = runs(_HEX[data], offsets)
    long = ends - starts >= 24
    found += [(2, s, e, s) for s, e in zip(starts[long].tolist(), ends[long].tolist(), strict=True)]
    for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
        text = data[a:b].tobytes()
        if b"AKIA" in text:
            found += [(1, a + m.start(), a + m.end(), a + m.start())
                      for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
        lower = text.lower()
        if any(name in lower for name in _ASSIGN_NAMES):
            found += [(0, a + m.start(), a + m.end(), a + m.start(2))
                      for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
        if b":" in text or b"=" in text:
            named += [(a + m.start(1), a + m.end(1)) for m in _VALUE.finditer(text)
                      if _NAME_END.search(text, max(0, m.start() - 16), m.start())]
    starts, ends = runs(_TOKEN[data], offsets)
    digits = np.concatenate(([0], np.cumsum(_DIGIT[data])))
    other = (ends - starts >= 16) & (digits[ends] > digits[starts])
    reach = dict(named)  # of a value and a run with the same start, the longer one counts
    for s, e in zip(starts[other].tolist(), ends[other].tolist(), strict=True):
        reach[s] = max(e, reach.get(s, e))
    starts, ends = np.array(sorted(reach.items()), np.int64).reshape(-1, 2).T
    if found:  # a candidate that overlaps a finding of the rules is the same secret
        spans = np.array(sorted((s, e) for _, s, e, _ in found))
        reach = np.maximum.accumulate(spans[:, 1])
        before = np.searchsorted(spans[:, 0], ends)
        free = (before == 0) | (reach[before - 1] <= starts)
        starts, ends = starts[free], ends[free]
    found += [(3, s, e, s) for s, e in zip(starts.tolist(), ends.tolist(), strict=True)]
    texts = np.searchsorted(offsets, [f[1] for f in found], "right") - 1
    return [(int(t), *f) for t, f in zip(texts, found, strict=True)]


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        all_bytes, all_offsets = flat_bytes(batch.column(2))
        for first, last in slices(all_offsets, 4 << 20):
            base = all_offsets[first]
            data, offsets = all_bytes[base:all_offsets[last]], all_offsets[first:last + 1] - base
            found = _findings(data, offsets)
            if not found:
                continue
            rows, kinds, starts, ends, windows = [], [], [], [], []
            later = byte_table(bytes(range(0x80, 0xC0)))
            for t, kind, start, end, value in found:
                a, b = int(offsets[t]), int(offsets[t + 1])
                left = max(a, value - _BEFORE)
                window = b"\0" * (_BEFORE - (value - left)) + data[left:min(b, value + _WIDTH - _BEFORE)].tobytes()
                rows.append(first + t)
                kinds.append(kind)
                starts.append(start - a - int(np.count_nonzero(later[data[a:start]])))
                ends.append(end - start + starts[-1] - int(np.count_nonzero(later[data[start:end]])))
                windows.append(window.ljust(_WIDTH, b"\0"))
            taken = pa.array(rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(taken), batch.column(1).take(taken), pa.array(kinds, pa.int32()),
                 pa.array(starts, pa.int64()), pa.array(ends, pa.int64()),
                 pa.array([k < 3 for k in kinds]), pa.array(windows, pa.binary())],
                ["doc_id", "row_key", "kind", "start", "end", "found", "window"])


def training_blocks(findings: DataFrame) -> DataFrame:
    """All findings and other candidates in blocks of about ``BLOCK_ROWS``: ``held`` (a
    fifth of them, held out) and ``rows``, in an order that doesn't depend on the input's."""
    key = F.concat_ws(":", "row_key", "kind", "start")
    keyed = findings.select(F.struct(key.alias("key"), "found", "window").alias("row"), F.xxhash64(key).alias("hash"))
    blocks = max(1, -(-findings.count() // BLOCK_ROWS))
    return (keyed.groupBy((F.pmod("hash", F.lit(5)) == 0).alias("held"), F.pmod(F.floor(F.col("hash") / 5), F.lit(blocks)).alias("block"))
            .agg(F.sort_array(F.collect_set("row")).alias("rows")).select("held", "rows"))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The windows and labels of each block."""
    for batch in batches:
        for i in range(batch.num_rows):
            _, found, windows = batch.column(batch.schema.get_field_index("rows")).slice(i, 1).flatten().flatten()
            yield flat_bytes(windows)[0].reshape(-1, _WIDTH), found.cast(pa.int8()).to_numpy(zero_copy_only=False).astype(float)


def train_network(findings: DataFrame, least_recall: float = 0.98, passes: int = 12) -> CharNetwork | None:
    """A network fitted on all findings and all other candidates.

    Each pass goes over every block of them, blocks apart from each other, and
    the next one starts from the mean of what they learned. A fifth is held out for
    the calibration and the threshold, which take the number of windows with each
    logit, rounded down to thousandths. Without both findings and other
    candidates there is nothing to learn.
    """
    work_root(findings.sparkSession)
    blocks = training_blocks(findings).checkpoint()
    sizes = {(r.held, r.found): r["count"] for r in
             blocks.select("held", F.explode("rows.found").alias("found")).groupBy("held", "found").count().collect()}
    if len({found for _, found in sizes}) < 2:
        return None
    fitted = blocks.where("NOT held") if (False, True) in sizes and (False, False) in sizes else blocks
    judged = blocks.where("held") if (True, True) in sizes else blocks
    network = CharNetwork.new()
    together = passes if fitted.count() == 1 else 1  # a single block needs no means

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned, seen = [], []
        for windows, labels in _blocks(batches):
            learned.append(replace(network, **{n: getattr(network, n).copy() for n in ("filters", "shift", "weights", "bias")}))
            learned[-1].fit(windows, labels, together, seed=done)
            seen.append(len(labels))
        if seen:
            yield pa.RecordBatch.from_pydict({"network": [pickle.dumps(network.averaged(learned, seen))], "seen": [sum(seen)]})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for windows, labels in _blocks(batches):
            yield pa.RecordBatch.from_pydict({"logit": np.floor(network.logits(windows) * 1000).astype(np.int64), "found": labels})

    for done in range(0, passes, together):
        parts = fitted.mapInArrow(fit, "network binary, seen long").collect()
        network = network.averaged([pickle.loads(r.network) for r in parts], [r.seen for r in parts])
    logits = judged.mapInArrow(count, "logit long, found double").groupBy("logit", "found").count().orderBy("logit", "found").toArrow()
    network.calibrate(logits.column("logit").to_numpy() / 1000, logits.column("found").to_numpy(), logits.column("count").to_numpy(),
                      least_recall)
    return network


def find_secrets(docs: DataFrame) -> DataFrame:
    """Every finding: ``doc_id``, ``row_key``, ``kind``, ``start``, ``end`` in
    characters (end exclusive), ``kind`` one of assign, access, hex, learned.

    Everything the rules find is returned; of the other candidates those that
    reach the network's threshold; these may overlap. ``row_key`` tells apart rows with equal or null ids and different texts. Null and empty texts have no
    findings; rows that repeat exactly repeat their findings.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    work_root(docs.sparkSession)
    found = (docs.select("doc_id", _row_key().alias("row_key"), F.col("text").cast("binary").alias("text"))
             .mapInArrow(_candidates, FINDING.format(kind=kind)).checkpoint())
    network = train_network(found)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = np.array(batch.column("found").to_pylist(), bool)
            keep = known.copy()
            if network and not known.all():
                windows = np.frombuffer(b"".join(w.as_py() for w in batch.column("window")), np.uint8)
                chance = network.probability(windows.reshape(-1, _WIDTH)[~known])
                keep[~known] = chance >= network.threshold
            yield batch.filter(pa.array(keep)).select(["doc_id", "row_key", "kind", "start", "end"])

    names = F.element_at(F.array(*map(F.lit, KINDS)), F.col("kind") + 1)
    return found.mapInArrow(judge, f"doc_id {kind}, row_key string, kind int, start long, end long").withColumn("kind", names)


def _row_key():
    return F.concat_ws("-", F.coalesce(F.col("doc_id").cast("string"), F.lit("null")), F.xxhash64("text"))


def secret_report(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, the numbers of findings by rule
    (``n_assign``, ``n_access``, ``n_hex``), ``base_sha256`` of the rules' spans and
    ``spans`` with all of them, each as kind:start:end, by start and then by kind."""
    place = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    span = F.struct("start", place.alias("place"), "end", "kind")
    found = find_secrets(docs).groupBy("row_key").agg(F.array_sort(F.collect_set(span)).alias("found"))
    known = F.coalesce("found", F.array().cast("array<struct<start:bigint,place:bigint,end:bigint,kind:string>>"))
    text = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")
    number = lambda kind: F.size(F.filter("found", lambda s: s.kind == kind)).cast("long")
    return (docs.select("doc_id", _row_key().alias("row_key")).join(found, "row_key", "left")
            .withColumn("found", known)
            .select("doc_id", number("assign").alias("n_assign"), number("access").alias("n_access"),
                    number("hex").alias("n_hex"),
                    F.sha2(text(F.filter("found", lambda s: s.kind != "learned")).cast("binary"), 256).alias("base_sha256"),
                    text(F.col("found")).alias("spans")))


def redact_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """The documents with every found secret replaced by ``mark``; other columns stay,
    and ``n_chars``, where there is one, follows the new text. Null texts stay null,
    and repeated rows are all kept. Columns may have any name."""
    found = find_secrets(docs).groupBy("row_key").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"))

    def cut(text, spans):
        # Walk over the spans; ``at`` is how far the text has been copied.
        start = F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("at"))
        step = lambda state, s: F.when(s.end <= state.at, state).otherwise(F.struct(
            F.concat(state.out, F.when(s.start >= state.at, F.concat(
                text.substr((state.at + 1).cast("int"), (s.start - state.at).cast("int")), F.lit(mark))).otherwise("")).alias("out"),
            s.end.alias("at")))
        return F.aggregate(spans, start, step, lambda s: F.concat(s.out, text.substr((s.at + 1).cast("int"), F.length(text))))

    rows = docs.select(_row_key().alias("row_key"), F.struct(*[docs[c] for c in docs.columns]).alias("doc"))
    columns = {c: F.col("doc").getField(c) for c in docs.columns}
    columns["text"] = F.when(F.col("spans").isNull(), columns["text"]).otherwise(cut(columns["text"], F.col("spans")))
    if "n_chars" in columns:
        columns["n_chars"] = F.when(F.col("spans").isNull(), columns["n_chars"]).otherwise(
            F.length(columns["text"]).cast(docs.schema["n_chars"].dataType))
    return rows.join(found, "row_key", "left").select(*[value.alias(c) for c, value in columns.items()])
