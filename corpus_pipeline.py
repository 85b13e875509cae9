"""From raw documents to training tokens, in five stages.

``run`` applies ``STAGES`` in order.  Every stage gets what the one before kept,
written as Parquet and read again, so a failed run can be looked into and no
stage computes an earlier one anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeload.llm import decontamination, mixing, near_duplicates, quality, queries
from tradeload.llm.tables import stored


def keep_good_quality(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.keep_good(documents, spark.read.parquet(f"{folder}/labels.parquet"))


def keep_one_of_each(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates, which share at least 80% of their passages."""
    return near_duplicates.drop_near_duplicates(documents, percent=80)


def remove_benchmark(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Cut out passages of benchmark items, and drop documents made up of them."""
    return decontamination.remove_passages(documents, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_to_weights(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Repeat, leave out and order documents so that the sources come near their target weights throughout."""
    return mixing.mixed_documents(documents)


def write_token_files(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Write the token files in the order of the mix; the result tells where each document lies in them."""
    return queries.write_tokens(spark, folder, mixing.in_written_order(documents), order=("part", "file", "row"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", remove_benchmark),
    ("source mixing", mix_to_weights),
    ("token files", write_token_files),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents.parquet`` in ``folder``; the last stage's result."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        documents = stored(stage(spark, documents, folder), name.replace(" ", "-"))
    return documents
