"""Bounded, repeatable samples for fitting classifiers."""

from __future__ import annotations

from math import ceil, sqrt

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F


def rows_per_class(rows: DataFrame, key: str, label: str, most: int) -> DataFrame:
    """Rows of up to ``most`` keys of each non-null label, those with the smallest hashes.

    The choice depends on the keys alone, so reruns agree. Each label's count
    tells below which hash that many keys lie, with ten standard deviations to
    spare; only keys below it are ranked, so no task ever ranks a whole class.
    The chosen keys, whose number is bounded, are then broadcast to pick the rows.
    """
    keys = rows.where(F.col(label).isNotNull() & F.col(key).isNotNull()).select(key, label).distinct()
    wanted = ceil(most + 10 * sqrt(most) + 10)
    share = F.least(F.lit(1.0), wanted / F.col("_keys"))
    low = (keys.join(F.broadcast(keys.groupBy(label).agg(F.count("*").alias("_keys"))), label)
           .withColumn("_hash", F.xxhash64(key)).where(F.col("_hash") / 2.0 ** 64 + 0.5 <= share))
    chosen = (low.withColumn("_place", F.row_number().over(W.partitionBy(label).orderBy("_hash", key)))
              .where(F.col("_place") <= most).select(key).distinct())
    return rows.where(F.col(label).isNotNull()).join(F.broadcast(chosen), key, "left_semi")
