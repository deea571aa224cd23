"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quarry.session import new_work_dir


def stored(rows: DataFrame) -> DataFrame:
    """The same rows, written once as compressed columns and read from there whenever they are used."""
    path = new_work_dir(rows.sparkSession, "step")
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
