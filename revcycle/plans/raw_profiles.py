"""Profiles of the raw landing tables: freshness, versions, parse failures, late rows.

These read every raw row (all versions), before the staging layer keeps only
the latest one, to show what the sources deliver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revcycle import schemas
from revcycle.functions import parse
from revcycle.functions.ratios import rounded_ratio
from revcycle.operators.dedup import first_per_group, latest_order, latest_per_key, without_null_tokens
from revcycle.plans.staging import clean_column


def _union(frames):
    return reduce(lambda a, b: a.unionByName(b), frames)


def raw_source_freshness(raw_tables) -> DataFrame:
    """Rows, files and first and last load time of each raw table."""
    return _union([
        raw_tables[t.raw_table].agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("_source_file").alias("file_count"),
            F.min("_loaded_at").alias("first_loaded_at"),
            F.max("_loaded_at").alias("last_loaded_at"))
        .select(F.lit(t.raw_table).alias("table_name"), "*")
        for t in schemas.TABLES])


def version_profile(raw: DataFrame, spec: schemas.TableSpec) -> DataFrame:
    """Keys, versions, exact copies and load-time ties of one raw table (one row).

    Rows are first collapsed to distinct rows with their multiplicity, so every
    later step works on distinct versions and exact copies never reach one task
    together.  A SHA-256 stands for the whole row, so long notes aren't shuffled.
    """
    row = F.sha2(F.to_json(F.array(*spec.raw_columns, "_source_file")), 256)
    keyed = (raw.groupBy(parse.raw_key(spec.key).alias("k"), "_loaded_at", row.alias("row"))
             .agg(F.count(F.lit(1)).alias("mult")))
    per_load = keyed.groupBy("k", "_loaded_at").agg(
        F.count(F.lit(1)).alias("versions_at"), F.sum("mult").alias("rows_at"))
    per_key = per_load.groupBy("k").agg(
        F.sum("versions_at").alias("versions"), F.sum("rows_at").alias("rows"),
        F.max_by("versions_at", "_loaded_at").alias("versions_at_latest"))
    return per_key.agg(
        F.sum("rows").cast("bigint").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count_if(F.col("versions") >= 2).alias("versioned_keys"),
        (F.sum("rows") - F.sum("versions")).cast("bigint").alias("copy_rows"),
        F.count_if(F.col("versions_at_latest") >= 2).alias("tied_keys"),
        F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("rows"))), F.lit(0))
        .cast("bigint").alias("null_key_rows")
    ).select(F.lit(spec.raw_table).alias("table_name"), "*")


def raw_version_profile(raw_tables) -> DataFrame:
    return _union([version_profile(raw_tables[t.raw_table], t) for t in schemas.TABLES])


def parse_failure_profile(raw_tables) -> DataFrame:
    """Per typed staging column: raw values present, values the parser rejects, and the rate."""
    frames = []
    for spec in schemas.TABLES:
        typed = spec.typed_columns()
        aggs = []
        for i, c in enumerate(typed):
            present = parse.clean_text(F.col(c.raw)).isNotNull()
            failed = present & clean_column(c).isNull()
            aggs += [F.count_if(present).alias(f"p{i}"), F.count_if(failed).alias(f"f{i}")]
        counts = raw_tables[spec.raw_table].agg(*aggs)
        pairs = ", ".join(f"'{c.name}', p{i}, f{i}" for i, c in enumerate(typed))
        frames.append(counts.selectExpr(
            f"'{spec.raw_table}' AS table_name",
            f"stack({len(typed)}, {pairs}) AS (column_name, raw_values, failed)"))
    out = _union(frames)
    return out.select("table_name", "column_name", "raw_values", "failed",
                      rounded_ratio("failed", "raw_values").alias("failure_rate"))


def initial_load(raw: DataFrame) -> DataFrame:
    """One row: the load time holding the most rows (the earliest on a tie)."""
    per_load = raw.groupBy("_loaded_at").agg(F.count(F.lit(1)).alias("n"))
    # One row per load: bounded by the number of deliveries, not by their size.
    return per_load.agg(F.min_by("_loaded_at", F.struct(-F.col("n"), F.col("_loaded_at")))
                        .alias("initial_loaded_at"))


def late_arriving_bills(raw_claims: DataFrame) -> DataFrame:
    """Bills whose first load came after the initial load, and how long after billing."""
    spec = schemas.CLAIMS
    key = parse.raw_key(spec.key)
    first = (raw_claims.where(key.isNotNull()).groupBy(key.alias("k"))
             .agg(F.min("_loaded_at").alias("first_loaded_at")))
    late = (first.crossJoin(F.broadcast(initial_load(raw_claims)))
            .where(F.col("first_loaded_at") > F.col("initial_loaded_at")))
    current = (latest_per_key(raw_claims.where(key.isNotNull()), spec.key, spec.raw_columns)
               .select(key.alias("k"), parse.parse_date(F.col("claim_billing_date"))
                       .alias("claim_billing_date")))
    return late.join(current, "k", "left").select(
        parse.clean_text(F.col("k")).alias("billing_id"), "first_loaded_at", "claim_billing_date",
        F.datediff(F.to_date("first_loaded_at"), F.col("claim_billing_date")).alias("delay_days"))


def payer_name_variants(raw_claims: DataFrame) -> DataFrame:
    """Raw payer spellings and the payer name each folds into."""
    raw_value = parse.null_tokens(F.col("insurance_provider"))
    return (raw_claims.select(raw_value.alias("raw_value")).where(F.col("raw_value").isNotNull())
            .groupBy("raw_value").agg(F.count(F.lit(1)).alias("raw_rows"))
            .select(F.upper(F.trim("raw_value")).alias("payer_name"), "raw_value", "raw_rows"))


SCD2_TRACKED = ("address", "city", "state", "zip_code", "insurance_type", "marital_status")


def patient_scd2_history(raw_patients: DataFrame) -> DataFrame:
    """Type-2 history of patient address and coverage across all loads.

    Per raw patient key and load time one version is kept (by the staging tie
    rule) and cleaned; a version opens a new history row when a tracked value
    differs from the previous version (NULL equals NULL).  Each key then holds
    at most one row per load, so the per-key windows stay small even for a key
    with many delivered rows.
    """
    spec = schemas.PATIENTS
    key = parse.raw_key(spec.key)
    keyed = without_null_tokens(raw_patients, spec.raw_columns).where(key.isNotNull()).withColumn("__k", key)
    per_load = first_per_group(keyed, ["__k", "_loaded_at"],
                               latest_order(spec.raw_columns)[1:])
    cols = {c.name: c for c in spec.columns}
    versions = per_load.select("__k", "_loaded_at",
                               *[clean_column(cols[n]) for n in ("patient_id",) + SCD2_TRACKED])
    w = Window.partitionBy("__k").orderBy("_loaded_at")
    changed = F.lit(False)
    for n in SCD2_TRACKED:
        changed = changed | ~F.col(n).eqNullSafe(F.lag(n).over(w))
    is_first = F.lag("_loaded_at").over(w).isNull()
    kept = versions.withColumn("__keep", is_first | changed).where("__keep")
    valid_to = F.lead("_loaded_at").over(Window.partitionBy("__k").orderBy("_loaded_at"))
    return kept.select("patient_id", *SCD2_TRACKED, F.col("_loaded_at").alias("valid_from"),
                       valid_to.alias("valid_to")) \
        .withColumn("is_current", F.col("valid_to").isNull())


def parse_failures_by_file(raw_tables) -> DataFrame:
    """Per raw table and delivered file: rows, values the staging parsers reject, and rows with any.

    Points at the deliveries that carry malformed dates, numbers, money or
    flags, so they can be sent back to the source before they reach reports.
    """
    frames = []
    for spec in schemas.TABLES:
        failed = [(parse.clean_text(F.col(c.raw)).isNotNull() & clean_column(c).isNull()).cast("int")
                  for c in spec.typed_columns()]
        total = reduce(lambda a, b: a + b, failed)
        frames.append(raw_tables[spec.raw_table].select("_source_file", total.alias("__bad"))
                      .groupBy("_source_file").agg(
                          F.count(F.lit(1)).alias("rows"),
                          F.sum("__bad").cast("bigint").alias("failed_values"),
                          F.count_if(F.col("__bad") > 0).alias("rows_with_failures"))
                      .select(F.lit(spec.raw_table).alias("table_name"), "*"))
    return _union(frames)
