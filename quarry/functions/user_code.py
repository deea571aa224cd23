"""User code on columns and batches, for logic the built-in functions cannot state.

Reports never use these: built-in expressions stay inside whole-stage code
generation, while Python code costs a round trip to a Python worker. When
user code is unavoidable it runs on Arrow batches, never row by row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@F.pandas_udf("string")
def text_before_dash(values: pd.Series) -> pd.Series:
    """The text before the first ``-`` (the year of an ISO date), one Arrow
    batch at a time. ``F.split_part(col, F.lit("-"), F.lit(1))`` computes the
    same inside the JVM and is what reports use."""
    return values.str.split("-", n=1).str[0]




def map_batches(df: DataFrame, fn: Callable[[pa.RecordBatch], pa.RecordBatch],
                schema: str) -> DataFrame:
    """Apply ``fn`` to every Arrow record batch of ``df`` in the executors.
    The function must be self-contained, since workers may not have this
    package on their path."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield fn(batch)
    return df.mapInArrow(run, schema)
