"""Star schema for reporting: patient, provider, payer and date dimensions, and
claim, encounter and denial facts.

Every dimension holds one row per natural key (the current version when the
staging table still carries twins of a key), and every fact keeps the grain of
its source table, so joins from a fact to a dimension never multiply rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revcycle.functions.buckets import age_band, payment_bucket
from revcycle.operators.dedup import first_per_group
from revcycle.operators.joins import left_join_skip_null_keys
from revcycle.plans.claims import outstanding, primary_diagnosis, procedure_totals
from revcycle.plans.clinical import dim_date
from revcycle.plans.revenue import dim_payer


def _newest_first():
    return [F.col("_loaded_at").desc(), F.col("_source_file").desc_nulls_last()]


def dim_patient(patients: DataFrame) -> DataFrame:
    """One row per patient id with demographics, coverage and age band."""
    p = first_per_group(patients.where(F.col("patient_id").isNotNull()), "patient_id",
                        _newest_first())
    return p.select("patient_id", "first_name", "last_name", "date_of_birth", "age",
                    age_band(F.col("age")).alias("age_band"), "gender", "ethnicity",
                    "insurance_type", "marital_status", "city", "state", "zip_code",
                    "registration_date", F.col("_loaded_at").alias("version_loaded_at"))


def dim_provider(providers: DataFrame) -> DataFrame:
    """One row per provider id; department also given in a case-folded form for grouping."""
    p = first_per_group(providers.where(F.col("provider_id").isNotNull()), "provider_id",
                        _newest_first())
    return p.select("provider_id", "provider_name", "department",
                    F.upper(F.col("department")).alias("department_group"), "specialty", "npi",
                    "is_inhouse", "location_state", "years_experience",
                    F.col("_loaded_at").alias("version_loaded_at"))


def _encounter_once(encounters: DataFrame) -> DataFrame:
    return first_per_group(encounters.where(F.col("encounter_id").isNotNull()), "encounter_id",
                           _newest_first())


def fact_encounters(encounters: DataFrame, diagnoses: DataFrame, procedures: DataFrame) -> DataFrame:
    """One row per staged encounter with its diagnosis and procedure measures.

    Encounters without an id, and twins of one id, keep their rows.
    """
    dx = (diagnoses.where(F.col("encounter_id").isNotNull()).groupBy("encounter_id").agg(
        F.count(F.lit(1)).alias("diagnosis_count"),
        F.count_if(F.col("is_chronic")).alias("chronic_diagnosis_count")))
    pd_ = primary_diagnosis(diagnoses).select("encounter_id",
                                              F.col("diagnosis_code").alias("pd_code"))
    px = procedure_totals(procedures.where(F.col("encounter_id").isNotNull()))
    measures = dx.join(pd_.where(F.col("encounter_id").isNotNull()), "encounter_id", "full").join(
        px, "encounter_id", "full")
    return (left_join_skip_null_keys(encounters, measures, "encounter_id").select(
                "encounter_id", "patient_id", "provider_id", "visit_date", "discharge_date",
                "visit_type", "department", "admission_type", "encounter_status",
                "length_of_stay_days", "is_readmitted",
                F.coalesce("pd_code", "primary_diagnosis_code").alias("primary_diagnosis_code"),
                F.coalesce("diagnosis_count", F.lit(0)).cast("bigint").alias("diagnosis_count"),
                F.coalesce("chronic_diagnosis_count", F.lit(0)).cast("bigint")
                .alias("chronic_diagnosis_count"),
                F.coalesce("procedure_count", F.lit(0)).cast("bigint").alias("procedure_count"),
                F.coalesce("total_procedure_cost", F.lit(0)).cast("decimal(28,2)")
                .alias("total_procedure_cost")))


def fact_claims(claims: DataFrame, denials: DataFrame, encounters: DataFrame) -> DataFrame:
    """One row per bill, keyed to patient, attending provider, payer and billing date.

    Denials are counted per claim before joining, so a claim with several
    denials still gives one row per bill.
    """
    den = (denials.where(F.col("claim_id").isNotNull()).groupBy("claim_id").agg(
        F.count(F.lit(1)).alias("denial_count"),
        F.sum("denied_amount").alias("denied_amount")))
    enc = _encounter_once(encounters).select("encounter_id", "provider_id", "visit_date",
                                             "department")
    billed, paid = F.col("billed_amount"), F.col("paid_amount")
    joined = claims.join(den, "claim_id", "left").join(enc, "encounter_id", "left")
    return joined.select(
        "billing_id", "claim_id", "patient_id", "encounter_id", "provider_id", "payer_name",
        "claim_billing_date", "department", "payment_method", "claim_status",
        "billed_amount", "paid_amount", outstanding(billed, paid).alias("outstanding_amount"),
        payment_bucket(billed, paid).alias("payment_bucket"),
        F.coalesce("denial_count", F.lit(0)).cast("bigint").alias("denial_count"),
        F.col("denied_amount").cast("decimal(28,2)").alias("denied_amount"),
        F.datediff("claim_billing_date", "visit_date").alias("days_visit_to_billing"))


def fact_denials(denials: DataFrame, claims: DataFrame) -> DataFrame:
    """One row per denial with its claim's payer and appeal outcome measures.

    A claim billed to several payers is attributed to the first payer name in
    code-point order, keeping the one-row-per-denial grain.
    """
    payer = (claims.where(F.col("claim_id").isNotNull()).groupBy("claim_id")
             .agg(F.min("payer_name").alias("payer_name")))
    d = denials.join(payer, "claim_id", "left")
    return d.select(
        "denial_id", "claim_id", "payer_name", "denial_reason_code", "denied_amount",
        "denial_date", "is_appeal_filed", "appeal_status", "appeal_resolution_date",
        "final_outcome",
        F.datediff("appeal_resolution_date", "denial_date").alias("days_to_resolution"),
        (F.col("appeal_status") == "APPROVED").alias("is_appeal_won"),
        (F.col("final_outcome") == "WRITTEN OFF").alias("is_written_off"))


def star_schema(models) -> dict[str, DataFrame]:
    """All dimensions and facts by name, from a mapping that holds the staging tables."""
    claims, denials, encounters = (models[f"stg_{name}"] for name in ("claims_billing", "denials", "encounters"))
    return {
        "dim_patient": dim_patient(models["stg_patients"]),
        "dim_provider": dim_provider(models["stg_providers"]),
        "dim_payer": dim_payer(claims),
        "dim_date": dim_date(encounters, models["stg_procedures"], claims, denials),
        "fact_claims": fact_claims(claims, denials, encounters),
        "fact_encounters": fact_encounters(encounters, models["stg_diagnoses"], models["stg_procedures"]),
        "fact_denials": fact_denials(denials, claims),
    }
