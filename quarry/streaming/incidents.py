"""Monthly incident counts kept current while incident export files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import month_key, us_day
from quarry.plans.incidents import INCIDENTS_TEXT_DDL
from quarry.streaming.keyed_table import batch_writer, updated_table


def incident_month_counts(rows: DataFrame) -> DataFrame:
    """Streaming counts per month and primary type of distinct incident rows.

    Copies share (id, updated_on), so de-duplication keeps one state entry
    per incident version, across files and restarts.
    """
    distinct = rows.dropDuplicates(["id", "updated_on"])
    return (distinct.select(month_key(us_day("date")).alias("month"),
                            F.col("primary_type").alias("type"))
            .filter(F.col("month").isNotNull())
            .groupBy("month", "type").agg(F.count(F.lit(1)).alias("count")))


def run_incident_stream(spark: SparkSession, input_dir: str, checkpoint_dir: str,
                        table_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Process every export file that has landed in ``input_dir`` since the
    last run (comma-delimited with a header, read with an all-text schema),
    update the result table by (month, type), and return its current rows.

    Progress lives in ``checkpoint_dir``: a rerun after a stop resumes where
    it left off without losing or double-counting rows.
    """
    reader = (spark.readStream.schema(INCIDENTS_TEXT_DDL).option("header", True)
              .option("quote", '"').option("escape", '"'))
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    query = (incident_month_counts(reader.csv(input_dir)).writeStream
             .outputMode("update")
             .foreachBatch(batch_writer(table_dir))
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    current = updated_table(spark, table_dir, ["month", "type"], ["count"])
    return current.select("month", "count", "type")
