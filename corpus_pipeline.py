"""Turns raw documents into shards of training data.

Each stage takes (spark, docs, base folder of the tables) and works on all
documents that the stage before it kept:

1. keep documents whose language can be identified,
2. keep one document of each near-duplicate group,
3. drop documents that hold passages of the ``benchmark`` table,
4. repeat or thin documents so that the sources reach their target weights,
5. place the rows into shards of equal size.

``run`` writes the result of each stage as Parquet to the shared folder and
reads it again, so a stage never repeats the work of earlier ones, also when
executors are lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crewlens.llm import decontaminate, language, mixing, sharding, simhash
from crewlens.session import job_dir
from crewlens.sources.tables import read_table


def keep_identified_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return language.keep_identified(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return simhash.keep_one_per_group(docs, shingle_words=4, distance=4)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return decontaminate.remove_contaminated(docs, read_table(spark, base_dir, "benchmark"), window=10)


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return mixing.repeat_to_targets(docs)


def place_into_shards(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return sharding.shard_documents(docs)


STAGES = [
    ("language", keep_identified_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("mixing", mix_to_target_weights),
    ("sharding", place_into_shards),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; returns its columns plus ``shard`` and ``slot``."""
    docs, folder = read_table(spark, base_dir, "documents"), job_dir(spark, "corpus_pipeline", fresh=True)
    for position, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{position}_{name}"
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
