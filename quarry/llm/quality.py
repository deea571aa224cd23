"""Quality scores by a linear model over n-grams, scaled by how telling they are.

Which n-grams a text holds matters, not how often. Each is scaled by the log
ratio of its counts in good and in bad documents (naive Bayes); a hinge-loss
model over these scaled indicators is then fitted by dual coordinate descent.
Both use a bounded sample of labelled documents. A last part of the sample,
left out of that fit, turns distances from the boundary into scores.

The n-grams are runs of two to four bytes with their case and marks, and runs
of words that repeat the word before them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.arrays import SpanHash, flat_bytes, mix, slices, words
from quarry.llm.samples import rows_per_class

BUCKETS = 1 << 18  # n-grams are told apart by a hash of so many values
LENGTHS = (2, 3, 4)
REPEATS = range(1, 10)
PENALTY = 1.0      # the most that one document weighs in the fit
PASSES = 30


def indicators(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct n-grams of each text, in no order."""
    data, offsets = flat_bytes(texts)
    place = np.zeros(BUCKETS, np.int64)
    for first, last in slices(offsets, 1 << 20):
        part, cuts = data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        starts, ends, own = words(part, cuts)
        hashes = SpanHash(part)(starts, ends)
        run, grams = part.astype(np.uint64), []
        for n in range(2, max(LENGTHS) + 1):
            run = (run[:-1] << np.uint64(8)) | part[n - 1:]
            if n in LENGTHS:
                grams.append((mix(run + np.uint64(n << 56)) >> np.uint64(46)).astype(np.int64))
        for k in range(last - first):
            a, b = cuts[k], cuts[k + 1]
            same = np.diff(np.flatnonzero(np.diff(hashes[own[k]:own[k + 1]], prepend=np.uint64(0), append=np.uint64(0))))
            longest = int(same.max(initial=1)) - 1
            held = np.concatenate([g[a:max(a, b - n + 1)] for n, g in zip(LENGTHS, grams, strict=True)]
                                  + [np.array([r for r in REPEATS if r <= longest], np.int64)])
            order = np.arange(len(held))
            place[held] = order  # keeps the last of equal ones
            yield held[place[held] == order]


@dataclass(frozen=True)
class QualityModel:
    """``ratios`` scale the n-grams, ``weights`` are those of the scaled ones; ``slope`` and ``offset`` make scores."""

    ratios: np.ndarray
    weights: np.ndarray
    slope: float
    offset: float

    def margin(self, held: np.ndarray) -> float:
        scaled = self.ratios[held]
        return float(scaled @ self.weights[held]) / max(1e-9, float(np.sqrt(scaled @ scaled)))

    def scores(self, texts: pa.Array) -> np.ndarray:
        margins = np.array([self.margin(held) for held in indicators(texts)], float)
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.offset, -30, 30)))


def hinge_weights(rows: list[np.ndarray], signs: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """Weights that keep scaled unit-length rows on their side, by dual coordinate descent."""
    weights, alpha, rng = np.zeros(BUCKETS), np.zeros(len(rows)), np.random.default_rng(7)
    scaled = [ratios[r] / max(1e-9, np.linalg.norm(ratios[r])) for r in rows]
    for _ in range(PASSES):
        most = 0.0
        for k in rng.permutation(len(rows)):
            slope = signs[k] * (scaled[k] @ weights[rows[k]]) - 1
            after = min(max(alpha[k] - slope, 0.0), PENALTY)  # the row has length one
            if after != alpha[k]:
                weights[rows[k]] += (after - alpha[k]) * signs[k] * scaled[k]
                most, alpha[k] = max(most, abs(after - alpha[k])), after
        if most < 1e-3:
            break
    return weights


def _calibrated(margins: np.ndarray, good: np.ndarray, n: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve from margins to labels, where each row stands for ``n``."""
    x, fit = np.column_stack((margins, np.ones(len(margins)))), np.array([1.0, 0.0])
    for _ in range(50):  # Newton's method; the small penalty keeps separable data finite
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        slope = x.T @ (n * (p - good)) + (0.01, 1e-6) * fit
        move = np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + np.diag((0.01, 1e-6)), slope)
        fit = fit - move * min(1, 2 / max(np.abs(move).max(), 1e-9))
    return float(fit[0]), float(fit[1])


def _fit(held: list[np.ndarray], good: np.ndarray, counts: np.ndarray) -> QualityModel:
    """The model of a sample, every fifth row of which is left for the scores; ``counts`` are all bad and good labels."""
    last = np.arange(len(held)) % 5 == 4
    n = np.zeros((2, BUCKETS))
    for h, label in zip(held, good.tolist(), strict=True):
        n[label, h] += 1
    shares = (n + 1) / (n.sum(axis=1, keepdims=True) + BUCKETS)
    ratios = np.log(shares[1] / shares[0])
    weights = hinge_weights([h for h, x in zip(held, last, strict=True) if not x], np.where(good, 1, -1)[~last], ratios)
    model = QualityModel(ratios, weights, 1.0, 0.0)
    margins = np.array([model.margin(h) for h, x in zip(held, last, strict=True) if x])
    own = np.bincount(good[last], minlength=2)
    slope, offset = _calibrated(margins, good[last], (counts / np.maximum(own, 1))[good[last]] * last.sum() / counts.sum())
    return QualityModel(ratios.astype(np.float32), weights.astype(np.float32), slope, offset)


def learn_quality(docs: DataFrame, labels: DataFrame, most_docs: int = 3000) -> QualityModel:
    """A model from ``doc_id`` and ``text``, and labels with ``doc_id`` and ``quality`` (0 or 1).

    Fitted in one task on at most ``most_docs`` ids of either label, chosen by a
    hash of the id, so that only these texts ever move. Rows without an id, text
    or label are left out; of rows with one id the smallest text counts. Without
    good or without bad labels every score is the share of good ones, or one
    half without any.
    """
    known = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).where("quality in (0, 1)")
    counts = np.zeros(2)
    for label, n in known.groupBy("quality").count().collect():
        counts[label] = n
    share = QualityModel(np.zeros(BUCKETS), np.zeros(BUCKETS), 0.0, float(np.log((counts[1] + 0.5) / (counts[0] + 0.5))))
    if not counts.all():
        return share

    def hold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [h.astype(np.int32).tobytes() for h in indicators(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("quality"), pa.array(held, pa.binary())], ["quality", "held"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, pa.schema([("quality", pa.int32()), ("held", pa.binary())]))
        good = table.column("quality").to_numpy()
        if 0 < good.sum() < len(good):
            model = _fit([np.frombuffer(h.as_py(), np.int32) for h in table.column("held")], good, counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([model.ratios.tobytes()]), pa.array([model.weights.tobytes()]), pa.array([model.slope]),
                 pa.array([model.offset])], ["ratios", "weights", "slope", "offset"])

    chosen = rows_per_class(known, "doc_id", "quality", most_docs).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    texts = (docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
             .groupBy("doc_id", "quality").agg(F.min("text").alias("text")))
    found = (texts.select("quality", "text").mapInArrow(hold, "quality int, held binary").repartition(1)
             .sortWithinPartitions(F.xxhash64("held"), "held")
             .mapInArrow(fit, "ratios binary, weights binary, slope double, offset double").collect())
    return QualityModel(np.frombuffer(found[0].ratios, np.float32), np.frombuffer(found[0].weights, np.float32),
                        found[0].slope, found[0].offset) if found else share


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.5) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher is better) and ``predicted`` (1 from ``threshold``) for every whole text.

    One row per input row; null and empty texts get the score of the boundary itself.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shared.value.scores(batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores), pa.array((scores >= threshold).astype(np.int32))],
                ["doc_id", "score", "predicted"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double, predicted int")
