"""From raw documents to sharded training data, one stored stage after the other.

Every stage takes (spark, docs, root), where `root` holds the side tables
`labels` and `benchmark`, and works on all documents that the stage before
kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revcycle.llm import decontamination, mixing, near_duplicates, quality, sharding
from revcycle.llm.storage import stored

SHARDS = 40


def keep_good_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.keep_good(docs, spark.read.parquet(f"{root}/labels.parquet"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return decontamination.drop_leaks(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or thin out documents so that small sources weigh more, in random order."""
    return mixing.mix_sources(docs).select(docs.columns)


def assign_shards(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add every document's shard."""
    return sharding.with_shard(docs, "doc_id", [1.0] * SHARDS)


STAGES = [
    ("quality classifier", keep_good_text),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_to_target_weights),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under `root`; each result is stored and read again."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
