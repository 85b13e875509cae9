"""Corpus operations over the tables of a folder.

Each function takes a session and a folder with ``documents.parquet``,
``labels.parquet`` and ``benchmark.parquet`` and works on all rows.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeload.llm import (
    decontamination,
    host_rules,
    language_model,
    lexical_search,
    licences,
    line_dedup,
    mixing,
    near_duplicates,
    quality,
    token_files,
)
from tradeload.llm.tables import new_folder, stored


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from three quarters of the labels."""
    return quality.score_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates every document belongs to."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def judge_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule measures of every document, and whether it and its source pass."""
    return host_rules.apply_host_rules(_table(spark, folder, "documents"))


def scan_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that documents consist of or carry as a line."""
    return licences.scan_licences(_table(spark, folder, "documents"), licences.known_licences(spark))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources takes from every document, and the slots of the mix that they fill."""
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    documents = _table(spark, folder, "documents").select("doc_id", "source", size.alias("size"))
    slots = F.transform("pieces", lambda piece: piece["slot"]).alias("slots")
    return mixing.mix_sources(documents).select("doc_id", "size", "source_size", "target", "taken", slots)


def write_tokens(
    spark: SparkSession, folder: str, documents: DataFrame | None = None, order: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Write all documents as token files in the shared folder; where each lies in them.

    The vocabulary is read from the folder that ``TOKENIZER_DIR`` names.
    """
    documents = _table(spark, folder, "documents") if documents is None else documents
    tokenizer, target = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), new_folder(spark, "tokens")
    shards = stored(token_files.write_token_files(documents, tokenizer, target, order=order), "shards")
    return token_files.read_token_files(shards, target)


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document come from benchmark items, and from which."""
    return decontamination.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def score_language(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a trigram model of nine tenths of them."""
    return language_model.score_documents(_table(spark, folder, "documents"))


def drop_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the lines that ten or more documents hold."""
    return line_dedup.line_report(_table(spark, folder, "documents"), least_documents=10)


def search_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return lexical_search.best_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), number=20)
