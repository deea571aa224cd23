"""Relational database import.

Connection properties come from the caller and are passed straight to the
JDBC reader; they are never logged or written anywhere.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, properties: Mapping[str, str],
              columns: Sequence[str] | None = None, split_by: str | None = None,
              lower: int | None = None, upper: int | None = None,
              slices: int = 1) -> DataFrame:
    """A database table as a DataFrame, read in ``slices`` parallel range
    queries on the integer column ``split_by`` (one query when ``slices`` is 1).

    ``lower`` and ``upper`` only shape the ranges: rows outside them land in
    the first and last slice, so every row is read exactly once. Restricting
    ``columns`` projects in the database query.
    """
    props = dict(properties)
    if split_by and slices > 1:
        df = spark.read.jdbc(url, table, column=split_by, lowerBound=lower,
                             upperBound=upper, numPartitions=slices, properties=props)
    else:
        df = spark.read.jdbc(url, table, properties=props)
    return df.select(*columns) if columns else df
