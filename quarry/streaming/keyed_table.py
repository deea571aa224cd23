"""A result table updated by key from a streaming query.

Each micro-batch's changed rows are written to ``<table>/updates`` under the
partition ``batch_id=<n>`` with dynamic partition overwrite, so replaying a
batch after a failure rewrites the same partition instead of adding a copy.
The table's current state is the row of each key from its latest batch.
Together with the stream's checkpoint this gives exactly-once results.

Once many batches have gathered, their outcome is folded: the current rows are
written to ``<table>/folded/<n>`` and ``<table>/folds`` notes that they stand for
all batches up to n. Readers then take those rows and the later batches only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FOLD_AFTER = 20  # batches


def batch_writer(table_dir: str):
    """A ``foreachBatch`` function that upserts a batch's rows into ``table_dir``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(f"{table_dir}/updates"))
    return write


def last_fold(spark: SparkSession, table_dir: str) -> int:
    """The last batch whose outcome is folded, -1 if none is."""
    try:
        return spark.read.schema("through bigint").parquet(f"{table_dir}/folds").agg(F.max("through")).first()[0]
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return -1


def read_current(spark: SparkSession, table_dir: str, keys: Sequence[str],
                 values: Sequence[str]) -> DataFrame:
    """The current rows of the table: per key, the values of its latest batch."""
    columns, folded = [*keys, *values, "batch_id"], last_fold(spark, table_dir)
    updates = spark.read.parquet(f"{table_dir}/updates").where(F.col("batch_id") > folded).select(*columns)
    if folded >= 0:
        updates = updates.unionByName(
            spark.read.parquet(f"{table_dir}/folded/{folded}").withColumn("batch_id", F.lit(folded)).select(*columns))
    latest = F.max_by(F.struct(*values), F.col("batch_id")).alias("_v")
    return updates.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_v.{v}").alias(v)
                                                              for v in values])


def fold_updates(spark: SparkSession, table_dir: str, keys: Sequence[str], values: Sequence[str],
                 after: int = FOLD_AFTER) -> None:
    """Fold the table's batches if there are ``after`` or more since the last time.

    Call it only between runs of the stream, when no batch can be replayed.
    The note is written last, so a fold that was cut short is not read.
    """
    newest = spark.read.parquet(f"{table_dir}/updates").agg(F.max("batch_id")).first()[0]
    if newest is None or newest - last_fold(spark, table_dir) < after:
        return
    read_current(spark, table_dir, keys, values).write.mode("overwrite").parquet(f"{table_dir}/folded/{newest}")
    spark.range(newest, newest + 1, numPartitions=1).toDF("through").write.mode("append").parquet(f"{table_dir}/folds")


def updated_table(spark: SparkSession, table_dir: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The current rows after a run of the stream, folded first where many batches have gathered."""
    fold_updates(spark, table_dir, keys, values)
    return read_current(spark, table_dir, keys, values)
