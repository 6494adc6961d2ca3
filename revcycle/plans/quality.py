"""The declared data checks of the staging tables and revenue models.

Forty-eight checks guard the fifteen models: unique and not-null keys,
not-null references, accepted category values, parent-child relationships and
a non-negative procedure cost.  Each report below reads the models through a
mapping ``name -> DataFrame`` (see ``plans.models.RevenueModels``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revcycle.operators import checks

# Key column of every model (unique and not null).
MODEL_KEYS = {
    "stg_patients": "patient_id",
    "stg_providers": "provider_id",
    "stg_encounters": "encounter_id",
    "stg_diagnoses": "diagnosis_id",
    "stg_procedures": "procedure_id",
    "stg_claims_billing": "billing_id",
    "stg_denials": "denial_id",
    "claim_payment_summary": "claim_id",
    "claim_denial_summary": "claim_id",
    "claim_cycle_times": "claim_id",
    "claim_financials": "claim_id",
    "claim_journey": "encounter_id",
    "ar_ageing": "claim_id",
    "provider_performance": "provider_id",
    "payer_performance": "payer_name",
}

# Further columns declared not null.
EXTRA_NOT_NULL = [
    ("stg_encounters", "patient_id"),
    ("stg_encounters", "provider_id"),
    ("stg_diagnoses", "encounter_id"),
    ("stg_procedures", "encounter_id"),
    ("stg_claims_billing", "patient_id"),
    ("stg_denials", "claim_id"),
]

# Accepted values per column, with the severity of a violation.
ACCEPTED_VALUES = [
    ("stg_patients", "gender", ("MALE", "FEMALE"), "warn"),
    ("stg_encounters", "encounter_status", ("COMPLETED",), "warn"),
    ("stg_claims_billing", "claim_status", ("PAID", "DENIED"), "error"),
    ("stg_denials", "appeal_status", ("APPROVED", "DENIED", "PENDING"), "warn"),
    ("claim_payment_summary", "payment_bucket", ("unpaid", "fully_paid", "partially_paid"), "error"),
    ("ar_ageing", "ageing_bucket", ("0-30", "31-60", "61-90", "90+"), "error"),
]

# Child model and column -> parent model and column.
RELATIONSHIPS = [
    ("stg_encounters", "patient_id", "stg_patients", "patient_id"),
    ("stg_encounters", "provider_id", "stg_providers", "provider_id"),
    ("stg_diagnoses", "encounter_id", "stg_encounters", "encounter_id"),
    ("stg_procedures", "encounter_id", "stg_encounters", "encounter_id"),
    ("stg_claims_billing", "patient_id", "stg_patients", "patient_id"),
]

# Lower bounds (warn only).
ACCEPTED_RANGES = [("stg_procedures", "procedure_cost", 0, "warn")]


def not_null_columns():
    return [(m, k) for m, k in MODEL_KEYS.items()] + EXTRA_NOT_NULL


def _union(frames):
    return reduce(lambda a, b: a.unionByName(b), frames)


def key_duplicates(models) -> DataFrame:
    """Non-NULL key values occurring on two or more rows of any model."""
    return _union([
        checks.check_unique(models[m], k).select(
            F.lit(m).alias("model"), F.lit(k).alias("column_name"),
            F.col("value").cast("string").alias("key_value"), "occurrences")
        for m, k in MODEL_KEYS.items()])


def null_required_values(models) -> DataFrame:
    """NULL counts of every declared not-null column, zero counts included.

    Each model is scanned once, counting all of its declared columns together.
    """
    by_model: dict[str, list[str]] = {}
    for m, c in not_null_columns():
        by_model.setdefault(m, []).append(c)
    frames = []
    for m, cols in by_model.items():
        counts = models[m].agg(*[F.count_if(F.col(c).isNull()).alias(f"n{i}")
                                 for i, c in enumerate(cols)])
        pairs = ", ".join(f"'{c}', n{i}" for i, c in enumerate(cols))
        frames.append(counts.selectExpr(f"'{m}' AS model",
                                        f"stack({len(cols)}, {pairs}) AS (column_name, null_rows)"))
    return _union(frames)


def unexpected_values(models) -> DataFrame:
    """Values outside each column's accepted list, with counts."""
    return _union([
        checks.check_accepted_values(models[m], c, values).select(
            F.lit(m).alias("model"), F.lit(c).alias("column_name"), "value", "occurrences")
        for m, c, values, _ in ACCEPTED_VALUES])


def orphan_references(models) -> DataFrame:
    """Child rows whose reference matches no parent row, per relation and value."""
    return _union([
        checks.check_relationships(models[child], col, models[parent], field)
        .groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("child_rows"))
        .select(F.lit(child).alias("child_model"), F.lit(col).alias("column_name"),
                F.lit(parent).alias("parent_model"), "value", "child_rows")
        for child, col, parent, field in RELATIONSHIPS])


def negative_procedure_costs(procedures: DataFrame) -> DataFrame:
    """Procedures whose cost is below zero (zero passes, NULL is ignored)."""
    return checks.check_accepted_range(procedures, "procedure_cost", 0).select(
        "procedure_id", "encounter_id", "procedure_code", "procedure_cost")


def _status(failures, severity):
    return F.when(failures == 0, F.lit("pass")).otherwise(
        F.lit("warn" if severity == "warn" else "fail"))


def _checks_frame(counts: DataFrame, checks) -> DataFrame:
    """Turn one row of named counts into one graded row per check.

    ``checks`` lists (count column, model, column, check name, severity).
    """
    rows = []
    for count_col, model, column, check, severity in checks:
        failures = F.col(count_col).cast("bigint")
        rows.append(F.struct(F.lit(model).alias("model"), F.lit(column).alias("column_name"),
                             F.lit(check).alias("check_name"), F.lit(severity).alias("severity"),
                             failures.alias("failures"),
                             _status(failures, severity).alias("status")))
    return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def quality_report(models) -> DataFrame:
    """All 48 declared checks, graded pass, warn or fail.

    ``failures`` counts offending distinct values for unique and
    accepted_values checks and offending rows otherwise.  Each model is read
    once for its key checks (one aggregation by key gives both the repeated
    values and the NULL rows) and once for its other column checks; each
    relationship is one anti join.
    """
    frames = []
    for m, k in MODEL_KEYS.items():
        per_key = models[m].groupBy(F.col(k).alias("__k")).agg(F.count(F.lit(1)).alias("__n"))
        counts = per_key.agg(
            F.count_if(F.col("__k").isNotNull() & (F.col("__n") > 1)).alias("dup"),
            F.coalesce(F.sum(F.when(F.col("__k").isNull(), F.col("__n"))), F.lit(0)).alias("nul"))
        frames.append(_checks_frame(counts, [("dup", m, k, "unique", "error"),
                                             ("nul", m, k, "not_null", "error")]))
    column_checks: dict[str, list] = {}
    for m, c in EXTRA_NOT_NULL:
        column_checks.setdefault(m, []).append(
            (F.count_if(F.col(c).isNull()), m, c, "not_null", "error"))
    for m, c, values, severity in ACCEPTED_VALUES:
        bad = F.col(c).isNotNull() & ~F.col(c).isin(*values)
        column_checks.setdefault(m, []).append(
            (F.count_distinct(F.when(bad, F.col(c))), m, c, "accepted_values", severity))
    for m, c, low, severity in ACCEPTED_RANGES:
        column_checks.setdefault(m, []).append(
            (F.count_if(F.col(c) < F.lit(low)), m, c, "accepted_range", severity))
    for m, items in column_checks.items():
        counts = models[m].agg(*[expr.alias(f"c{i}") for i, (expr, *_) in enumerate(items)])
        frames.append(_checks_frame(counts, [(f"c{i}", *rest) for i, (_, *rest) in enumerate(items)]))
    for child, col, parent, field in RELATIONSHIPS:
        counts = checks.check_relationships(models[child], col, models[parent], field).agg(
            F.count(F.lit(1)).alias("orphans"))
        frames.append(_checks_frame(counts, [("orphans", child, col, "relationships", "error")]))
    return _union(frames)


# Row counts that do not fit a bigint are reported as this one.
LARGEST_BIGINT = (1 << 63) - 1


def claim_fanout_guard(claims: DataFrame, denials: DataFrame, encounters: DataFrame) -> DataFrame:
    """Claims whose wide-table row count would exceed their bill count, without building it.

    For a claim with n bills and d denials, the wide table pairs its n payment
    rows with its n*max(d,1) denial-summary rows and with one cycle-time row per
    matching encounter row of each bill (at least one per bill).  The count is
    computed from per-key counts, so a claim billed a thousand times costs a
    thousand rows here, not a billion.
    """
    k = F.col("claim_id")
    enc_rows = encounters.where(F.col("encounter_id").isNotNull()) \
        .groupBy("encounter_id").agg(F.count(F.lit(1)).alias("enc_rows"))
    bills = (claims.where(k.isNotNull()).select("claim_id", "encounter_id")
             .join(enc_rows, "encounter_id", "left")
             .groupBy("claim_id").agg(
                 F.count(F.lit(1)).alias("bills"),
                 F.sum(F.greatest(F.coalesce("enc_rows", F.lit(0)), F.lit(1))).alias("cycle_rows")))
    den = denials.where(k.isNotNull()).groupBy("claim_id").agg(F.count(F.lit(1)).alias("denials"))
    joined = bills.join(den, "claim_id", "left")
    d = F.coalesce("denials", F.lit(0)).cast("bigint")
    n = F.col("bills").cast("decimal(38,0)")
    rows = (n * n * F.greatest(d, F.lit(1)).cast("decimal(38,0)")
            * F.col("cycle_rows").cast("decimal(38,0)"))
    return (joined.select("claim_id", F.col("bills").cast("bigint").alias("bills"),
                          d.alias("denials"), rows.alias("financial_rows"))
            .where(F.col("financial_rows") > F.col("bills"))
            .select("claim_id", "bills", "denials",
                    F.least("financial_rows", F.lit(LARGEST_BIGINT).cast("decimal(38,0)")).cast("bigint")
                    .alias("financial_rows")))
