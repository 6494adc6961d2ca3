"""Claim models: payment, denial, cycle-time, wide financial, journey and ageing tables.

All take staging DataFrames and return DataFrames.  Joins use plain equality,
so a NULL ``claim_id`` or ``encounter_id`` matches nothing; such rows bypass
the shuffle (see ``operators.joins``).  A claim billed more than once, or with
several denials, multiplies rows in the wide table; that is the defined
behaviour, and ``claim_fanout_guard`` reports it before the table is built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revcycle.functions.buckets import ageing_bucket, payment_bucket
from revcycle.functions.ratios import rounded_ratio
from revcycle.operators.dedup import first_per_group
from revcycle.operators.joins import left_join_skip_null_keys, null_columns_like

PAYMENT_COLUMNS = ["claim_id", "billing_id", "patient_id", "encounter_id", "payer_name",
                   "payment_method", "claim_billing_date", "billed_amount", "paid_amount",
                   "claim_status", "outstanding_amount", "payment_rate", "payment_bucket"]

DENIAL_DETAIL_COLUMNS = ["denial_id", "denial_reason_code", "denial_reason_description",
                         "denied_amount", "denial_date", "is_appeal_filed", "appeal_status",
                         "appeal_resolution_date", "final_outcome"]


def outstanding(billed, paid):
    """Billed minus paid, a NULL read as 0; negative when overpaid."""
    return (F.coalesce(billed, F.lit(0)) - F.coalesce(paid, F.lit(0))).cast("decimal(19,2)")


def payment_rate(billed, paid):
    """paid / billed to 4 places, uncapped; NULL without a bill amount or payment."""
    return rounded_ratio(paid, billed, 4, numerator_type="decimal(18,2)",
                         denominator_type="decimal(18,2)")


def claim_payment_summary(claims: DataFrame) -> DataFrame:
    """Balance, payment rate and payment bucket for every bill."""
    billed, paid = F.col("billed_amount"), F.col("paid_amount")
    return claims.select(
        "claim_id", "billing_id", "patient_id", "encounter_id", "payer_name", "payment_method",
        "claim_billing_date", "billed_amount", "paid_amount", "claim_status",
        outstanding(billed, paid).alias("outstanding_amount"),
        payment_rate(billed, paid).alias("payment_rate"),
        payment_bucket(billed, paid).alias("payment_bucket"))


def _denial_side(denials: DataFrame) -> DataFrame:
    return denials.select("claim_id", *DENIAL_DETAIL_COLUMNS)


def claim_denial_summary(claims: DataFrame, denials: DataFrame, join=left_join_skip_null_keys) -> DataFrame:
    """Every bill paired with every denial of its claim (or one row with NULL denial columns).

    With stored claims, ``left_join_few_matches`` spares bills without a denial the shuffle.
    """
    bills = claims.select("claim_id", "billing_id", "patient_id", "encounter_id", "payer_name",
                          "billed_amount", "claim_status",
                          F.col("denial_reason").alias("claim_denial_reason"))
    joined = join(bills, _denial_side(denials), "claim_id")
    return joined.select(
        "claim_id", "billing_id", "patient_id", "encounter_id", "payer_name", "billed_amount",
        "claim_status", "claim_denial_reason", *DENIAL_DETAIL_COLUMNS,
        F.col("denial_id").isNotNull().alias("is_denied"),
        F.col("appeal_resolution_date").isNotNull().alias("has_appeal_resolution"))


def claim_cycle_times(claims: DataFrame, encounters: DataFrame) -> DataFrame:
    """Signed days from visit and from discharge to billing for every bill."""
    bills = claims.select("encounter_id", "claim_id", "billing_id", "claim_billing_date")
    visits = encounters.select("encounter_id", "visit_date", "discharge_date", "length_of_stay_days")
    joined = left_join_skip_null_keys(bills, visits, "encounter_id")
    billed = F.col("claim_billing_date")
    return joined.select(
        "claim_id", "billing_id", "encounter_id", "visit_date", "discharge_date",
        "length_of_stay_days", "claim_billing_date",
        F.datediff(billed, F.col("visit_date")).alias("days_visit_to_billing"),
        F.datediff(billed, F.col("discharge_date")).alias("days_discharge_to_billing"))


FINANCIAL_COLUMNS = [
    "claim_id", "billing_id", "patient_id", "encounter_id", "payer_name", "payment_method",
    "claim_status", "billed_amount", "paid_amount", "outstanding_amount", "payment_rate",
    "payment_bucket", "is_denied", "denial_reason_code", "denial_reason_description",
    "denied_amount", "denial_date", "is_appeal_filed", "appeal_status", "appeal_resolution_date",
    "final_outcome", "visit_date", "discharge_date", "claim_billing_date", "days_visit_to_billing",
    "days_discharge_to_billing"]


def claim_financials(payment: DataFrame, denial: DataFrame, cycle: DataFrame) -> DataFrame:
    """Wide claim table: payment facts, then denial facts, then cycle times, joined on claim_id.

    Every payment row pairs with every denial-summary row and every cycle-time
    row of its claim; a NULL claim_id keeps one row with NULL denial and
    cycle columns (including ``claim_billing_date``, which comes from the
    cycle-time side).
    """
    p = payment.select(*[c for c in PAYMENT_COLUMNS if c != "claim_billing_date"])
    d = denial.select("claim_id", "is_denied", *DENIAL_DETAIL_COLUMNS[1:])
    t = cycle.select("claim_id", "visit_date", "discharge_date", "claim_billing_date",
                     "days_visit_to_billing", "days_discharge_to_billing")
    key = F.col("claim_id")
    # The three sides share the key, so the two joins run over one partitioning.
    keyed = (p.where(key.isNotNull())
             .join(d.where(key.isNotNull()), "claim_id", "left")
             .join(t.where(key.isNotNull()), "claim_id", "left"))
    unkeyed = p.where(key.isNull()).select(
        *p.columns, *null_columns_like(d, d.columns[1:]), *null_columns_like(t, t.columns[1:]))
    return keyed.unionByName(unkeyed).select(*FINANCIAL_COLUMNS)


def primary_diagnosis(diagnoses: DataFrame) -> DataFrame:
    """One primary diagnosis per encounter: the smallest diagnosis_id as text, NULL ids last."""
    primary = diagnoses.where(F.col("is_primary_diagnosis"))
    order = [F.col("diagnosis_id").asc_nulls_last(), F.col("diagnosis_code").asc_nulls_last(),
             F.col("diagnosis_description").asc_nulls_last()]
    return first_per_group(primary, "encounter_id", order).select(
        "encounter_id", "diagnosis_id", "diagnosis_code", "diagnosis_description")


def procedure_totals(procedures: DataFrame) -> DataFrame:
    """Rows and non-NULL cost per encounter (a NULL cost still counts as a row)."""
    return procedures.groupBy("encounter_id").agg(
        F.count(F.lit(1)).alias("procedure_count"),
        F.sum("procedure_cost").alias("total_procedure_cost"))


JOURNEY_ENCOUNTER_COLUMNS = [
    "encounter_id", "patient_id", "provider_id", "visit_date", "visit_type", "department",
    "reason_for_visit", "admission_type", "discharge_date", "length_of_stay_days",
    "encounter_status", "is_readmitted"]


def claim_journey(encounters: DataFrame, primary: DataFrame, procedures: DataFrame,
                  claims: DataFrame) -> DataFrame:
    """Each encounter with its primary diagnosis, procedure totals and every resulting bill."""
    e = encounters.select(*JOURNEY_ENCOUNTER_COLUMNS,
                          F.col("primary_diagnosis_code").alias("own_code"))
    pd_ = primary.select("encounter_id", F.col("diagnosis_code").alias("pd_code"),
                         F.col("diagnosis_description").alias("pd_description"))
    bills = claims.select("encounter_id", "claim_id", "claim_status", "billed_amount", "paid_amount")
    key = F.col("encounter_id")
    # All four sides are keyed by encounter_id: one partitioning serves the three joins.
    joined = (e.where(key.isNotNull())
              .join(pd_.where(key.isNotNull()), "encounter_id", "left")
              .join(procedure_totals(procedures).where(key.isNotNull()), "encounter_id", "left")
              .join(bills.where(key.isNotNull()), "encounter_id", "left"))
    unkeyed = e.where(key.isNull()).select(
        *e.columns, F.lit(None).cast("string").alias("pd_code"),
        F.lit(None).cast("string").alias("pd_description"),
        F.lit(None).cast("bigint").alias("procedure_count"),
        F.lit(None).cast("decimal(28,2)").alias("total_procedure_cost"),
        F.lit(None).cast("string").alias("claim_id"), F.lit(None).cast("string").alias("claim_status"),
        F.lit(None).cast("decimal(18,2)").alias("billed_amount"),
        F.lit(None).cast("decimal(18,2)").alias("paid_amount"))
    return joined.unionByName(unkeyed).select(
        *JOURNEY_ENCOUNTER_COLUMNS,
        F.coalesce("pd_code", "own_code").alias("primary_diagnosis_code"),
        F.col("pd_description").alias("primary_diagnosis_description"),
        F.coalesce("procedure_count", F.lit(0)).cast("bigint").alias("procedure_count"),
        F.coalesce("total_procedure_cost", F.lit(0)).cast("decimal(28,2)").alias("total_procedure_cost"),
        "claim_id", "claim_status", "billed_amount", "paid_amount")


def latest_billing_date(claims: DataFrame) -> DataFrame:
    """One row: the latest billing date over all bills (never the clock)."""
    return claims.agg(F.max("claim_billing_date").alias("as_of_date"))


def ar_ageing(financials: DataFrame, claims: DataFrame) -> DataFrame:
    """Open balances aged against the latest billing date in the data."""
    open_rows = financials.where(F.col("outstanding_amount") > 0)
    # One row, so broadcasting it is always safe.
    as_of = F.broadcast(latest_billing_date(claims))
    days = F.datediff(F.col("as_of_date"), F.col("claim_billing_date"))
    return open_rows.crossJoin(as_of).select(
        "claim_id", "billing_id", "patient_id", "payer_name", "claim_status", "billed_amount",
        "paid_amount", "outstanding_amount", "claim_billing_date", "as_of_date",
        days.alias("days_outstanding"), ageing_bucket(days).alias("ageing_bucket"))
