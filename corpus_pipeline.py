"""From raw documents to a training mix: each stage keeps, mends or draws documents.

Every stage is a function (spark, docs, data_dir) that works on all its predecessor kept; its
result is written as Parquet in the shared work folder and read again for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.llm import language, mixing, near_duplicates, secret_scan
from quarry.llm.decontamination import without_benchmarks
from quarry.session import cut_lineage
from quarry.sources.readers import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without letters and those that fit no single language."""
    return language.in_known_language(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the smallest doc_id of each group that shares 80% of its five-word shingles."""
    return near_duplicates.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return without_benchmarks(docs, read_table(spark, data_dir, "benchmark"))


def blank_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts by their kind; every document stays."""
    return secret_scan.without_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Draw documents so that the words of each source meet its weight."""
    return mixing.mixed_texts(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", blank_secrets),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages in order to the table ``documents`` of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, data_dir))
    return docs
