"""Groups of linked rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import work_root


def connected_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that it is connected with, for
    every node of ``a``-``b`` links that is not a root itself.

    Each step hands a node's larger neighbours to its smallest one, then all its
    smaller neighbours and itself to the smallest of them, which keeps what is
    connected and ends with every node linked to its root alone. Steps are
    checkpointed, so a lost executor costs no more than one of them.
    """
    work_root(links.sparkSession)

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())

    edges = (links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
             .where("node > root").distinct().checkpoint())
    before, now = None, state(edges)
    while now != before:
        both = edges.unionAll(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
        larger = (both.join(least, "node").where("root > node")
                  .select(F.col("root").alias("node"), F.col("least").alias("root")).distinct())
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        edges = (larger.join(least, "node").where("root > least").select(F.col("root").alias("node"), F.col("least").alias("root"))
                 .unionAll(least.select("node", F.col("least").alias("root"))).distinct().checkpoint())
        before, now = now, state(edges)
    return edges
