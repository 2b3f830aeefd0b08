"""From raw documents to a training mix, in five stages.

Each stage takes (spark, docs, folder) and returns a DataFrame; `run` stores
what a stage returns and hands the stored rows to the next one. All stages but
the last keep the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.llm import decontaminate, jobs, language, mixing, privacy, simhash
from pulseframe.llm.tables import stored


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without words and those whose language cannot be told."""
    return language.keep_identified(docs, language.train(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.keep_one_of_each(docs, jobs.SHINGLE_WORDS, jobs.MOST_BITS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    return decontaminate.without_benchmark_items(docs, jobs.table(spark, folder, "benchmark"))


def generalise_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data, and words that reveal it, by their kind."""
    return privacy.without_personal_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Read the sources by their curriculum: a row per reading of a document, in training order."""
    mixed = mixing.mix(docs, jobs.alternating_curriculum, mixing.count_words(F.col("text")))
    return mixing.in_training_order(stored(mixed, "mix"))


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_leaks),
    ("personal data", generalise_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = jobs.table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
