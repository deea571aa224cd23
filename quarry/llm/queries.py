"""Runs of the corpus operators over the tables of a data set folder.

Each takes a session and the folder, applies its operator to whole tables and
returns one row per document, or per node of the conversation trie.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.decontamination import contamination_report
from quarry.llm.fingerprints import compare_with_followers
from quarry.llm.language_id import identify, learn_profiles
from quarry.llm.near_dedup import near_duplicates
from quarry.llm.prefix_trie import shared_openings_trie
from quarry.llm.quality import learn_quality, score_quality
from quarry.llm.secret_scan import secret_report
from quarry.llm.source_mix import words_taken
from quarry.llm.suffix_dedup import repeated_bytes_report
from quarry.llm.token_alignment import align_tokens
from quarry.llm.token_counts import count_tokens
from quarry.llm.toxicity import learn_toxicity, score_toxicity
from quarry.llm.window_dedup import repeated_words_report
from quarry.tables import read_table


def _fold(parts: int):
    """The part of a document, from 0, that a checksum of its id puts it in."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def run_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read_table(spark, folder, "documents"), model)


def run_language_id(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_table(spark, folder, "documents")
    held_out = _fold(4) == 2
    found = identify(docs, learn_profiles(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def labelled_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    return docs.select("doc_id", "text").join(labels.select("doc_id", "toxic"), "doc_id")


def run_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_table(spark, folder, "documents")
    held_out = _fold(3) == 1
    model = learn_toxicity(labelled_documents(docs, read_table(spark, folder, "labels")).where(~held_out))
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def run_quality(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_table(spark, folder, "documents")
    held_out = _fold(3) == 1
    model = learn_quality(docs.where(~held_out), read_table(spark, folder, "labels").where(~held_out))
    return score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def run_token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    files = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return align_tokens(read_table(spark, folder, "documents"), *files)


def run_prefix_trie(spark: SparkSession, folder: str) -> DataFrame:
    return shared_openings_trie(read_table(spark, folder, "conversations"))


def run_secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    return secret_report(read_table(spark, folder, "documents"))


def run_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    return compare_with_followers(read_table(spark, folder, "documents"))


def run_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    return words_taken(read_table(spark, folder, "documents"))


def run_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    return contamination_report(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def run_suffix_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return repeated_bytes_report(read_table(spark, folder, "documents"))


def run_window_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return repeated_words_report(read_table(spark, folder, "documents"))


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return near_duplicates(read_table(spark, folder, "documents"))
