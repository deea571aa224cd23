"""Joins with an explicit NULL policy."""

from __future__ import annotations

from pyspark.sql import DataFrame

def join(left: DataFrame, right: DataFrame, on, how: str = "inner") -> DataFrame:
    """Equi-join. ``on`` is a column name list (key kept once) or a condition
    (both key columns kept). ``how`` is any Spark join type."""
    return left.join(right, on, how)


def anti_join(left: DataFrame, right: DataFrame, on) -> DataFrame:
    """Rows of ``left`` with no match in ``right``.

    Written as a left anti join, not as an outer join plus an IS NULL filter:
    the anti join never materialises the matched pairs.
    """
    return left.join(right, on, "left_anti")


def semi_join(left: DataFrame, right: DataFrame, on) -> DataFrame:
    """Rows of ``left`` with at least one match, each once."""
    return left.join(right, on, "left_semi")
