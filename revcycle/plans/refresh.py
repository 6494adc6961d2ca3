"""Batch refresh runs: rebuild and store the staging tables, all fifteen models or the star schema."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from revcycle.plans import quality, star
from revcycle.plans.models import ALL_MODELS, STAGING_MODELS, RevenueModels
from revcycle.session import ensure_checkpoint_dir
from revcycle.sources.store import ModelStore, ScratchTables


def _report(spark: SparkSession, counts) -> DataFrame:
    return spark.createDataFrame(counts, "model string, row_count bigint")


def staging_refresh(spark: SparkSession, raw_tables, store: ModelStore) -> DataFrame:
    """Store the seven staging tables, replacing earlier copies; report their row counts."""
    models = RevenueModels(raw_tables)
    counts = []
    for name in STAGING_MODELS:
        stored = store.materialize(name, models[name])
        counts.append((name, stored.count()))
    store.publish()
    return _report(spark, counts)


def revenue_models_refresh(spark: SparkSession, raw_tables, store: ModelStore):
    """Store all fifteen models in dependency order, then run the declared checks on them.

    Each model is built from the stored copies of the models it reads, so no
    lineage is computed twice.  Returns (row counts per model, stored quality report).
    """
    models = RevenueModels(raw_tables).materialize(store.materialize, ALL_MODELS)
    counts = [(name, models[name].count()) for name in ALL_MODELS]
    report = store.materialize("quality_report", quality.quality_report(models))
    store.publish()
    return _report(spark, counts), report


def marts_refresh(spark: SparkSession, raw_tables, store: ModelStore) -> DataFrame:
    """Store the dimensions and facts of the star schema; report their row counts.

    They are built from the staging tables, each stored once for the run, and are
    published together once all of them are written.
    """
    staging = RevenueModels(raw_tables).materialize(
        ScratchTables(spark, ensure_checkpoint_dir(spark), "marts-staging"), STAGING_MODELS)
    tables = star.star_schema(staging)
    with ThreadPoolExecutor(max_workers=4) as pool:
        stored = list(pool.map(store.materialize, tables, tables.values()))
    counts = [(name, df.count()) for name, df in zip(tables, stored)]
    store.publish()
    return _report(spark, counts)
