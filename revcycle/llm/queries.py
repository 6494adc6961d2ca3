"""The corpus operators applied to the tables of a folder.

Every function takes (spark, root), reads whole tables `<root>/<table>.parquet`
and returns one row per document or page unless it says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcycle.llm import decontamination, exact_dedup, language_model, mixing, near_duplicates, quality, repeated_spans, sharding, simhash, toxicity, warc
from revcycle.llm.storage import shared_folder


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """The training mix: documents repeated or thinned so that small sources weigh more."""
    return mixing.mix_sources(_table(spark, root, "documents"), flatten=0.7)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in forty shards."""
    return sharding.shard_manifest(_table(spark, root, "documents"), shards=40)


def duplicate_texts(spark: SparkSession, root: str) -> DataFrame:
    """Which documents repeat a text, and which copy stays."""
    return exact_dedup.exact_duplicates(_table(spark, root, "documents"))


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages as WARC records, read them back, and list them by URL and time.

    The pages have no capture time, so page_id counts the seconds of the crawl.
    """
    start = F.to_timestamp(F.lit("2025-01-01 00:00:00"))
    pages = _table(spark, root, "pages").withColumn(
        "captured_at", F.timestamp_seconds(F.unix_timestamp(start) + F.coalesce("page_id", F.lit(0))))
    folder = shared_folder(spark, "archives")
    warc.write_archives(pages, folder)
    merged = warc.capture_histories(warc.read_index(spark, folder))
    return merged.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to",
                         "url_key", "captured_at", "run", "offset")


def text_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's chance of being good text."""
    return quality.quality_scores(_table(spark, root, "documents"), _table(spark, root, "labels"))


def text_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Every document's chance of being toxic."""
    return toxicity.toxicity_scores(_table(spark, root, "documents"), _table(spark, root, "labels"))


def near_duplicate_texts(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents linked by a shingle similarity of 0.8 or more."""
    return near_duplicates.near_duplicate_groups(_table(spark, root, "documents"))


def leaked_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """Which documents contain which benchmark items: one row per document and item."""
    return decontamination.benchmark_leaks(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def text_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Every document's probability under a language model of the other six sevenths of the corpus.

    Documents whose checksum of the id leaves 2 when divided by 7 are held out of training.
    """
    checksum = F.crc32(F.encode(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "UTF-8"))
    return language_model.language_model_scores(_table(spark, root, "documents"), checksum % 7 == 2)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document once passages that occur again are cut out."""
    return repeated_spans.cut_repeats(_table(spark, root, "documents")).drop("kept")


def similar_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents linked by SimHash fingerprints that differ in at most four bits."""
    return simhash.simhash_groups(_table(spark, root, "documents"))
