"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.stored import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it is connected with) for every node of ``a``-``b`` links.

    Every node takes the smallest root among its own and its neighbours', then
    its root's root, until nothing changes. Each step is written to the
    work folder, so a lost executor costs no more than that step.
    """
    both = stored(links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
                  .where("a != b").distinct())
    roots = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root")).select(
        "node", F.least("node", "root").alias("root")))
    while True:
        near = (both.join(roots.select(F.col("node").alias("b"), "root"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near")))
        closer = roots.join(near, "node").select("node", F.least("root", "near").alias("root"), F.col("root").alias("was"))
        above = roots.select(F.col("node").alias("root"), F.col("root").alias("above"))
        closer = stored(closer.join(above, "root", "left").select(
            "node", F.least("root", F.coalesce("above", "root")).alias("root"), "was"))
        roots = closer.select("node", "root")
        if closer.where("root != was").isEmpty():
            return roots
