"""From raw documents to a training mix: drop toxic documents, near-duplicates
and leaked benchmark passages, redact secrets, then mix the sources.

Every stage takes the session, the documents its predecessor kept and the
folder with the other tables. All but the last return documents in the same
columns. Each result is written to the shared work folder before the next stage
reads it, so a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.llm.decontamination import drop_contaminated
from quarry.llm.near_dedup import drop_near_duplicates
from quarry.llm.queries import labelled_documents
from quarry.llm.secret_scan import redact_secrets
from quarry.llm.source_mix import mixed_text
from quarry.llm.toxicity import drop_toxic, learn_toxicity
from quarry.session import new_work_dir
from quarry.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a model learned from the folder's labels does not reject."""
    return drop_toxic(docs, learn_toxicity(labelled_documents(docs, read_table(spark, folder, "labels"))))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates, alike in 80% of their five-word shingles."""
    return drop_near_duplicates(docs, percent=80)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the folder's benchmark."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets redacted."""
    return redact_secrets(docs)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Blocks of text from all sources in their target shares."""
    return mixed_text(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("benchmark", without_benchmark),
    ("secrets", without_secrets),
    ("source_mix", mixed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; returns the mix."""
    work, docs = new_work_dir(spark, "corpus"), read_table(spark, folder, "documents")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
