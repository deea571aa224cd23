import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from quarry.llm.quality import BUCKETS, hinge_weights, indicators, learn_quality, score_quality
from quarry.llm.samples import rows_per_class
from tests.llm.helpers import DDL, odd_documents, prose


def test_quality_of_documents_that_were_not_learned_from(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    scored = score_quality(docs.where("doc_id % 3 = 1"), learn_quality(docs, labels.where("doc_id % 3 != 1"))).join(labels, "doc_id")
    right = {r.quality: r.share for r in scored.groupBy("quality").agg(F.avg((F.col("predicted") == F.col("quality"))
                                                                              .cast("int")).alias("share")).collect()}
    assert right[0] > 0.95 and right[1] > 0.99


def test_odd_rows_and_missing_labels(spark):
    docs = odd_documents(spark).withColumn("quality", F.lit("other"))
    labels = docs.selectExpr("doc_id", "CASE WHEN doc_id % 2 = 0 THEN 1 WHEN doc_id % 4 = 1 THEN 0 END AS quality", "1 AS text")
    docs, labels = docs.unionAll(docs), labels.unionAll(labels)
    scores = score_quality(docs, learn_quality(docs, labels)).collect()
    assert len(scores) == docs.count() and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in scores)
    assert len({r.score for r in scores if r.doc_id in (10, 13)}) == 1  # null and empty
    none = spark.createDataFrame([], DDL)
    assert {r.score for r in score_quality(docs, learn_quality(docs, labels.where("false"))).collect()} == {0.5}
    assert score_quality(none, learn_quality(none, labels)).count() == 0
    assert all(r.score > 0.9 for r in score_quality(docs, learn_quality(docs, labels.where("quality = 1"))).collect())


def test_indicators_are_the_distinct_runs_of_bytes():
    texts = ["abcab", "", None, "no no no", prose(3, 400)]
    held = [h.tolist() for h in indicators(pa.array(texts))]
    runs = [{t.encode()[k:k + n] for n in (2, 3, 4) for k in range(len(t.encode()) - n + 1)} for t in (x or "" for x in texts)]
    assert [len(h) for h in held[:3]] == [len(r) for r in runs[:3]] and len(held[3]) == len(runs[3]) + 2
    assert all(len(h) == len(set(h)) for h in held) and len(held[4]) > 0.98 * len(runs[4])


def test_hinge_weights_leave_no_row_that_could_improve():
    rng = np.random.default_rng(1)
    rows = [rng.choice(300, 12, replace=False) for _ in range(80)]
    signs, ratios = np.where(np.arange(80) % 3, 1, -1), np.zeros(BUCKETS)
    ratios[:300] = rng.normal(size=300)
    scaled = np.zeros((80, 300))
    for k, r in enumerate(rows):
        scaled[k, r] = ratios[r] / np.linalg.norm(ratios[r])
    found = hinge_weights(rows, signs, ratios)[:300]
    loss = lambda w: 0.5 * w @ w + np.maximum(0, 1 - signs * (scaled @ w)).sum()
    assert all(loss(found) <= loss(found + rng.normal(scale=0.02, size=300)) for _ in range(300))


def test_samples_take_the_smallest_hashes_of_each_class(spark):
    rows = spark.range(5000).selectExpr("id", "IF(id % 50 = 0, 'rare', 'common') AS kind", "xxhash64(id) AS hash")
    got = {(r.kind, r.id) for r in rows_per_class(rows.unionAll(rows), "id", "kind", 150).collect()}
    for kind, n in (("rare", 100), ("common", 150)):
        assert {i for k, i in got if k == kind} == {r.id for r in rows.where(F.col("kind") == kind).orderBy("hash").limit(n).collect()}
