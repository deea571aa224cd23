"""Word counts and keywords of key/value text records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import split_words
from quarry.operators.windows import top_k_per_group
from quarry.sources.files import read_format, write_format
from quarry.sources.sequence import read_sequence_file
from quarry.tables import read_table


def word_count(records: DataFrame) -> DataFrame:
    """Occurrences of each word across keys and values of the distinct records.

    Words are split on the single space character only, empty tokens
    dropped; case, accents, tabs and punctuation stay part of a word. Both
    fields are split in one projection and the counts aggregate partially in
    each task, so the most frequent word costs one partial row per task.
    """
    distinct = records.dropDuplicates(["key"])
    words = F.concat(F.coalesce(split_words("key"), F.array().cast("array<string>")),
                     F.coalesce(split_words("value"), F.array().cast("array<string>")))
    return (distinct.select(F.explode(words).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def record_keywords(records: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` words of each record that set it apart: those that are frequent
    in it and rare in other records (occurrences times the logarithm of all
    records over those with the word).

    Words are split as in :func:`word_count`, from the value alone. Scores equal to
    6 decimals are ordered by word; words that every record has score 0 and are left out.
    """
    counted = (records.dropDuplicates(["key"]).select("key", F.explode(split_words("value")).alias("word"))
               .groupBy("key", "word").agg(F.count(F.lit(1)).alias("times")))
    held = counted.groupBy("word").agg(F.count(F.lit(1)).alias("records"))
    n = counted.select(F.count_distinct("key")).scalar()
    scored = (counted.join(held, "word").where(F.col("records") < n)
              .select("key", "word", (F.col("times") * F.log(n / F.col("records"))).alias("score")))
    order = [F.round("score", 6).desc(), F.col("word").asc()]
    return (top_k_per_group(scored, ["key"], order, k, "row_number", "position")
            .select("key", "position", "word", "score"))


def run_record_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    return record_keywords(read_table(spark, data_dir, "text_records"))


def word_count_job(spark: SparkSession, sequence_path: str, out_dir: str, files: int = 8
                   ) -> DataFrame:
    """Word counts of a key/value SequenceFile written as ``files`` Avro files."""
    records = read_sequence_file(spark, sequence_path, "string", "string")
    write_format(word_count(records), out_dir, "avro", files=files, mode="overwrite")
    return read_format(spark, out_dir, "avro")
