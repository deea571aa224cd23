"""Sorts, limits and top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame




def sort_within_files(df: DataFrame, cluster: Sequence[str], order: Sequence[Column],
                      partitions: int | None = None) -> DataFrame:
    """Rows hash-clustered by ``cluster`` and sorted by ``order`` inside each
    partition, without a global sort. The local sort alone does not group
    rows, so the rows are first clustered by the key."""
    clustered = df.repartition(partitions, *cluster) if partitions else df.repartition(*cluster)
    return clustered.sortWithinPartitions(*order)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``. Planned as a per-task top-k followed
    by a merge of at most k rows per task, never a full sort."""
    return df.orderBy(*order).limit(k)


def preview(df: DataFrame, n: int) -> DataFrame:
    """Any ``n`` rows, no ordering implied; reads only as many partitions as it needs."""
    return df.limit(n)
