"""Hadoop SequenceFiles of (key, value) records.

SequenceFiles are only reachable through the RDD API, so this module is the
one place where rows leave the DataFrame API: rows are mapped to tuples in
the executors and written with ``saveAsSequenceFile``; no data passes
through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WHOLE_NUMBERS = ("tinyint", "smallint", "int", "bigint")


def write_sequence_file(df: DataFrame, path: str, key: str, value: str,
                        codec: str | None = None) -> None:
    """Rows as (key, Text value) records; a NULL value is written as an empty
    string. Text keys give Text, whole numbers IntWritable or LongWritable.

    A file holds one class of keys, chosen by each number's size. If numbers
    need both, the small ones go to the folder ``int`` under ``path`` and the
    others to ``long``. ``codec`` names a Hadoop codec class.
    """
    pairs = df.select(F.col(key).alias("k"),
                      F.coalesce(F.col(value).cast("string"), F.lit("")).alias("v"))
    parts = {"": pairs}
    if pairs.schema["k"].dataType.simpleString() in WHOLE_NUMBERS:
        small = F.col("k").between(-2 ** 31, 2 ** 31 - 1)
        if {r[0] for r in pairs.select(small).distinct().collect()} >= {True, False}:
            parts = {"/int": pairs.where(small), "/long": pairs.where(~small)}
    for folder, rows in parts.items():
        rows.rdd.map(tuple).saveAsSequenceFile(path + folder, compressionCodecClass=codec)


def read_sequence_file(spark: SparkSession, path: str, key_type: str = "string",
                       value_type: str = "string", names=("key", "value")) -> DataFrame:
    """A SequenceFile as a two-column DataFrame with the given types."""
    rdd = spark.sparkContext.sequenceFile(f"{path}/*")  # files, or folders for each class of keys
    schema = f"{names[0]} {key_type}, {names[1]} {value_type}"
    return spark.createDataFrame(rdd, schema)
