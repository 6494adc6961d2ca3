"""Runnable jobs: each takes a session and the folder holding the raw tables.

Every job reads the landing tables under ``root`` (``<root>/<table>.parquet``)
and returns the DataFrame of one model or report without triggering it, so a
caller can show, write or count it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from revcycle import schemas
from revcycle.functions import pseudonyms
from revcycle.plans import (
    clinical, current, dashboards, delivery, identity, payments, quality, raw_profiles, receivables, refresh, research,
    revenue, risk, star,
)
from revcycle.plans.models import ALL_MODELS, FINAL_MODELS, RevenueModels
from revcycle.session import ensure_checkpoint_dir
from revcycle.sources import inbound
from revcycle.sources.raw import RawTables, raw_path, read_raw
from revcycle.sources.store import ModelStore, ScratchTables, new_run_folder
from revcycle.streaming import current_state


def models(spark: SparkSession, root: str) -> RevenueModels:
    return RevenueModels(RawTables(spark, root))


def checkpointed_models(spark: SparkSession, root: str, names=ALL_MODELS, unstored=()) -> RevenueModels:
    """The named models, all fifteen by default, each but the ``unstored`` written once under the checkpoint folder.

    Reports that read many models (the checks) then scan stored rows instead
    of recomputing the shared lineage in every branch.
    """
    return models(spark, root).materialize(
        ScratchTables(spark, ensure_checkpoint_dir(spark)), names, unstored=unstored)


# Staging tables.

def stg_patients(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root)["stg_patients"]


def stg_providers(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root)["stg_providers"]


def stg_encounters(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root)["stg_encounters"]


def stg_diagnoses(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root)["stg_diagnoses"]


def stg_procedures(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root)["stg_procedures"]


def stg_claims_billing(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root)["stg_claims_billing"]


def stg_denials(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root)["stg_denials"]


def stg_payments(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root)["stg_payments"]


def stg_appeals(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root)["stg_appeals"]


def primary_diagnosis(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root)["primary_diagnosis"]


# Revenue models.

def claim_payment_summary(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root)["claim_payment_summary"]


def claim_denial_summary(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root)["claim_denial_summary"]


def claim_cycle_times(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root)["claim_cycle_times"]


def claim_financials(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root)["claim_financials"]


def claim_journey(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root)["claim_journey"]


def ar_ageing(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root)["ar_ageing"]


def provider_performance(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root)["provider_performance"]


def payer_performance(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root)["payer_performance"]


# Data-quality reports.

def key_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return quality.key_duplicates(checkpointed_models(spark, root, unstored=FINAL_MODELS))


def null_required_values(spark: SparkSession, root: str) -> DataFrame:
    return quality.null_required_values(checkpointed_models(spark, root, unstored=FINAL_MODELS))


def unexpected_values(spark: SparkSession, root: str) -> DataFrame:
    return quality.unexpected_values(checkpointed_models(
        spark, root, {model for model, *_ in quality.ACCEPTED_VALUES}))


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    return quality.orphan_references(checkpointed_models(
        spark, root, {name for child, _, parent, _ in quality.RELATIONSHIPS for name in (child, parent)}))


def negative_procedure_costs(spark: SparkSession, root: str) -> DataFrame:
    return quality.negative_procedure_costs(models(spark, root)["stg_procedures"])


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    # Other final models are read by more than one check.
    return quality.quality_report(checkpointed_models(
        spark, root, unstored=("claim_journey", "provider_performance", "payer_performance")))


def claim_fanout_guard(spark: SparkSession, root: str) -> DataFrame:
    m = models(spark, root)
    return quality.claim_fanout_guard(m["stg_claims_billing"], m["stg_denials"], m["stg_encounters"])


# Revenue, denial and appeal reports.

def denial_reason_rollup(spark: SparkSession, root: str) -> DataFrame:
    return revenue.denial_reason_rollup(models(spark, root)["stg_denials"])


def appeal_outcomes_by_payer(spark: SparkSession, root: str) -> DataFrame:
    m = models(spark, root)
    return revenue.appeal_outcomes_by_payer(m["stg_denials"], m["stg_claims_billing"])


def appeal_turnaround(spark: SparkSession, root: str) -> DataFrame:
    return revenue.appeal_turnaround(models(spark, root)["stg_denials"])


def written_off_revenue(spark: SparkSession, root: str) -> DataFrame:
    m = models(spark, root)
    return revenue.written_off_revenue(m["stg_denials"], m["stg_claims_billing"])


def monthly_billing_trend(spark: SparkSession, root: str) -> DataFrame:
    return revenue.monthly_billing_trend(models(spark, root)["claim_payment_summary"])


def department_revenue(spark: SparkSession, root: str) -> DataFrame:
    m = models(spark, root)
    return revenue.department_revenue(m["stg_encounters"], m["stg_claims_billing"])


def ar_ageing_by_payer(spark: SparkSession, root: str) -> DataFrame:
    return revenue.ar_ageing_by_payer(models(spark, root)["ar_ageing"])


def clean_claim_rate(spark: SparkSession, root: str) -> DataFrame:
    m = models(spark, root)
    return revenue.clean_claim_rate(m["stg_claims_billing"], m["stg_denials"])


def top_outstanding_bills(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    return revenue.top_outstanding_bills(models(spark, root)["claim_payment_summary"], k)


def multi_bill_claims(spark: SparkSession, root: str) -> DataFrame:
    return revenue.multi_bill_claims(models(spark, root)["stg_claims_billing"])


def overpaid_bills(spark: SparkSession, root: str) -> DataFrame:
    return revenue.overpaid_bills(models(spark, root)["stg_claims_billing"])


def denial_status_mismatch(spark: SparkSession, root: str) -> DataFrame:
    m = models(spark, root)
    return revenue.denial_status_mismatch(m["stg_claims_billing"], m["stg_denials"])


def orphan_bills(spark: SparkSession, root: str) -> DataFrame:
    m = models(spark, root)
    return revenue.orphan_bills(m["stg_claims_billing"], m["stg_encounters"])


def patient_balances(spark: SparkSession, root: str) -> DataFrame:
    return revenue.patient_balances(models(spark, root)["claim_payment_summary"])


def payer_mix_by_department(spark: SparkSession, root: str) -> DataFrame:
    m = models(spark, root)
    return revenue.payer_mix_by_department(m["stg_encounters"], m["stg_claims_billing"])


def approx_patients_by_payer(spark: SparkSession, root: str) -> DataFrame:
    return revenue.approx_patients_by_payer(models(spark, root)["stg_claims_billing"])


def billing_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    m = models(spark, root)
    return revenue.billing_lag_quantiles(m["stg_claims_billing"], m["stg_encounters"])


def dim_payer(spark: SparkSession, root: str) -> DataFrame:
    return revenue.dim_payer(models(spark, root)["stg_claims_billing"])


# Payments and receivables.

def payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    m = models(spark, root)
    return payments.payment_reconciliation(m["stg_payments"], m["stg_claims_billing"])


def bill_payment_ledger(spark: SparkSession, root: str) -> DataFrame:
    m = models(spark, root)
    return payments.bill_payment_ledger(m["stg_payments"], m["stg_claims_billing"])


def cash_collection_curve(spark: SparkSession, root: str) -> DataFrame:
    m = models(spark, root)
    return payments.cash_collection_curve(m["stg_payments"], m["stg_claims_billing"])


def ar_ageing_by_payment_date(spark: SparkSession, root: str) -> DataFrame:
    m = models(spark, root)
    return payments.ar_ageing_by_payment_date(m["stg_payments"], m["stg_claims_billing"])


def receivables_roll_forward(spark: SparkSession, root: str) -> DataFrame:
    return receivables.receivables_roll_forward(RawTables(spark, root)["claims_and_billing"])


def revenue_bottlenecks(spark: SparkSession, root: str) -> DataFrame:
    m = models(spark, root)
    return receivables.revenue_bottlenecks(m["claim_payment_summary"], m["stg_denials"], m["stg_encounters"])


def denial_root_causes(spark: SparkSession, root: str) -> DataFrame:
    m = models(spark, root)
    return receivables.denial_root_causes(m["stg_claims_billing"], m["stg_encounters"], m["stg_diagnoses"])


def revenue_kpi_cube(spark: SparkSession, root: str) -> DataFrame:
    m = models(spark, root)
    return dashboards.revenue_kpi_cube(m["claim_payment_summary"], m["stg_encounters"])


def cycle_step_times(spark: SparkSession, root: str) -> DataFrame:
    m = models(spark, root)
    return dashboards.cycle_step_times(m["stg_claims_billing"], m["stg_encounters"], m["stg_denials"], m["stg_appeals"],
                                       m["stg_payments"])


# Clinical, patient and provider reports.

def unbilled_encounters(spark: SparkSession, root: str) -> DataFrame:
    m = models(spark, root)
    return clinical.unbilled_encounters(m["stg_encounters"], m["stg_procedures"],
                                        m["stg_claims_billing"])


def encounter_date_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return clinical.encounter_date_anomalies(models(spark, root)["stg_encounters"])


def readmission_by_department(spark: SparkSession, root: str) -> DataFrame:
    return clinical.readmission_by_department(models(spark, root)["stg_encounters"])


def high_cost_encounters(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    return clinical.high_cost_encounters(models(spark, root)["stg_procedures"], k)


def patient_history(spark: SparkSession, root: str) -> DataFrame:
    m = models(spark, root)
    return clinical.patient_history(m["stg_encounters"], m["stg_claims_billing"])


def patient_revisits_30d(spark: SparkSession, root: str) -> DataFrame:
    return clinical.patient_revisits_30d(models(spark, root)["stg_encounters"])


def provider_procedure_mix(spark: SparkSession, root: str) -> DataFrame:
    return clinical.provider_procedure_mix(models(spark, root)["stg_procedures"])


def provider_daily_workload(spark: SparkSession, root: str) -> DataFrame:
    return clinical.provider_daily_workload(models(spark, root)["stg_encounters"])


def diagnosis_billing_profile(spark: SparkSession, root: str) -> DataFrame:
    return clinical.diagnosis_billing_profile(models(spark, root)["claim_journey"])


def chronic_patient_cost(spark: SparkSession, root: str) -> DataFrame:
    m = models(spark, root)
    return clinical.chronic_patient_cost(m["stg_encounters"], m["stg_diagnoses"],
                                         m["claim_payment_summary"])


def patient_demographic_mix(spark: SparkSession, root: str) -> DataFrame:
    return clinical.patient_demographic_mix(models(spark, root)["stg_patients"])


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    m = models(spark, root)
    return clinical.dim_date(m["stg_encounters"], m["stg_procedures"], m["stg_claims_billing"],
                             m["stg_denials"])


def patient_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return identity.patient_identity_clusters(models(spark, root)["stg_patients"])


def person_master(spark: SparkSession, root: str) -> DataFrame:
    m = models(spark, root)
    return identity.person_master(identity.patient_identity_clusters(m["stg_patients"]), m["stg_patients"],
                                  m["stg_encounters"], m["claim_payment_summary"])


# Raw-table profiles.

def raw_source_freshness(spark: SparkSession, root: str) -> DataFrame:
    return raw_profiles.raw_source_freshness(RawTables(spark, root))


def raw_version_profile(spark: SparkSession, root: str) -> DataFrame:
    return raw_profiles.raw_version_profile(RawTables(spark, root))


def parse_failure_profile(spark: SparkSession, root: str) -> DataFrame:
    return raw_profiles.parse_failure_profile(RawTables(spark, root))


def late_arriving_bills(spark: SparkSession, root: str) -> DataFrame:
    return raw_profiles.late_arriving_bills(RawTables(spark, root)["claims_and_billing"])


def payer_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return raw_profiles.payer_name_variants(RawTables(spark, root)["claims_and_billing"])


def patient_scd2_history(spark: SparkSession, root: str) -> DataFrame:
    return raw_profiles.patient_scd2_history(RawTables(spark, root)["patients"])


# Refresh runs, loads and merges that store tables.  They write under the
# session's shared folders (the SQL warehouse for stored models, the
# checkpoint folder for load targets and stream state), each run in a new
# folder of its own.

def _warehouse(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/revcycle"


def _scratch(spark: SparkSession, prefix: str) -> str:
    return new_run_folder(ensure_checkpoint_dir(spark), prefix)


def staging_refresh(spark: SparkSession, root: str, namespace: str = "dev") -> DataFrame:
    store = ModelStore(spark, _warehouse(spark), namespace)
    return refresh.staging_refresh(spark, RawTables(spark, root), store)


def revenue_models_refresh(spark: SparkSession, root: str, namespace: str = "dev") -> DataFrame:
    store = ModelStore(spark, _warehouse(spark), namespace)
    counts, _ = refresh.revenue_models_refresh(spark, RawTables(spark, root), store)
    return counts


def delivery_refresh(spark: SparkSession, root: str, loaded_at: str = inbound.DEFAULT_LOADED_AT,
                     namespace: str = "dev") -> DataFrame:
    """Store the models of the raw tables, take in the delivered lines, and report what changed in each model."""
    load = inbound.LandingLoad(spark, _scratch(spark, "landing"), loaded_at)
    return delivery.delivery_refresh(spark, RawTables(spark, root), inbound_lines(spark, root), load,
                                     checkpointed_models(spark, root), ModelStore(spark, _warehouse(spark), namespace))


def marts_refresh(spark: SparkSession, root: str, namespace: str = "dev") -> DataFrame:
    store = ModelStore(spark, _warehouse(spark), namespace, "marts")
    return refresh.marts_refresh(spark, RawTables(spark, root), store)


def deidentified_encounters(spark: SparkSession, root: str, secret_file: str | None = None) -> DataFrame:
    """The research extract, its pseudonyms keyed with a secret file.

    The file is the one given or named by the environment variable
    REVCYCLE_SECRET_FILE.  Without either, a random secret is made once and kept in the
    warehouse folder, so that later runs give the same pseudonyms.
    """
    path = secret_file or os.environ.get("REVCYCLE_SECRET_FILE")
    if not path:
        path = f"{_warehouse(spark)}/pseudonym-secret"
        pseudonyms.make_secret(spark, path)
    m = models(spark, root)
    return research.deidentified_encounters(m["stg_encounters"], star.dim_patient(m["stg_patients"]),
                                            m["stg_claims_billing"], pseudonyms.secret_pads(spark, path))


def inbound_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_raw(spark, root, "inbound_lines")


def inbound_header_audit(spark: SparkSession, root: str) -> DataFrame:
    return inbound.header_audit(inbound_lines(spark, root))


def inbound_records(spark: SparkSession, root: str) -> DataFrame:
    return inbound.inbound_records(inbound_lines(spark, root))


def inbound_load(spark: SparkSession, root: str,
                 loaded_at: str = inbound.DEFAULT_LOADED_AT) -> DataFrame:
    load = inbound.LandingLoad(spark, _scratch(spark, "landing"), loaded_at)
    return load.run(inbound_lines(spark, root))


def inbound_load_restart(spark: SparkSession, root: str, stop_after_files: int = 3,
                         loaded_at: str = inbound.DEFAULT_LOADED_AT) -> DataFrame:
    """Run a load that stops after ``stop_after_files`` files, then run it again to completion."""
    load = inbound.LandingLoad(spark, _scratch(spark, "landing"), loaded_at)
    lines = inbound_lines(spark, root)
    load.run(lines, max_files=stop_after_files)
    return load.run(lines).select("table_name", "status", "rows_loaded")


def claims_upsert_from_inbound(spark: SparkSession, root: str,
                               loaded_at: str = inbound.DEFAULT_LOADED_AT) -> DataFrame:
    """Store the current claims, merge the valid claims delivery into them, return the result."""
    table = current.CurrentTable(spark, _scratch(spark, "current-claims"), schemas.CLAIMS)
    table.merge(read_raw(spark, root, "claims_and_billing"))
    records = inbound.inbound_records(inbound_lines(spark, root))
    table.merge(current.delivery_rows(records, schemas.CLAIMS, loaded_at))
    return table.cleaned()


def stream_claims_current(spark: SparkSession, root: str) -> DataFrame:
    table, _ = current_state.run_current_table(
        spark, raw_path(root, "claims_and_billing"), _scratch(spark, "stream-claims"),
        schemas.CLAIMS)
    return table.cleaned()


def stream_open_balance_by_payer(spark: SparkSession, root: str) -> DataFrame:
    _, rollups = current_state.run_current_table(
        spark, raw_path(root, "claims_and_billing"), _scratch(spark, "stream-balance"),
        schemas.CLAIMS, rollup=current_state.OPEN_BALANCE)
    return rollups.read()


def stream_denials_by_week(spark: SparkSession, root: str) -> DataFrame:
    _, rollups = current_state.run_current_table(
        spark, raw_path(root, "denials"), _scratch(spark, "stream-denials"),
        schemas.DENIALS, rollup=current_state.DENIALS_BY_WEEK)
    return rollups.read()


def stream_load_monitor(spark: SparkSession, root: str) -> DataFrame:
    return current_state.load_monitor(spark, raw_path(root, "claims_and_billing"),
                                      _scratch(spark, "stream-monitor"))


# Risk models.  Each job returns the scores and publishes its held-out
# evaluation as the SQL view ``<model>_evaluation``.

def _scratch_tables(spark: SparkSession) -> ScratchTables:
    return ScratchTables(spark, ensure_checkpoint_dir(spark))


def _scored(result, model: str) -> DataFrame:
    result.report(model).createOrReplaceTempView(f"{model}_evaluation")
    return result.scores


def denial_risk_model(spark: SparkSession, root: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    m = models(spark, root)
    result = risk.denial_risk_model(m["stg_claims_billing"], m["stg_encounters"],
                                    m["stg_diagnoses"], m["stg_procedures"], m["stg_patients"],
                                    store=_scratch_tables(spark))
    return _scored(result, "denial_risk_model")


def readmission_risk_model(spark: SparkSession, root: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    m = models(spark, root)
    result = risk.readmission_risk_model(m["stg_encounters"], m["stg_diagnoses"],
                                         m["stg_procedures"], m["stg_patients"],
                                         store=_scratch_tables(spark))
    return _scored(result, "readmission_risk_model")


def appeal_success_model(spark: SparkSession, root: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    m = models(spark, root)
    result = risk.appeal_success_model(m["stg_denials"], m["stg_claims_billing"],
                                       store=_scratch_tables(spark))
    return _scored(result, "appeal_success_model")


# Star schema.

def dim_patient(spark: SparkSession, root: str) -> DataFrame:
    return star.dim_patient(models(spark, root)["stg_patients"])


def dim_provider(spark: SparkSession, root: str) -> DataFrame:
    return star.dim_provider(models(spark, root)["stg_providers"])


def fact_claims(spark: SparkSession, root: str) -> DataFrame:
    m = models(spark, root)
    return star.fact_claims(m["stg_claims_billing"], m["stg_denials"], m["stg_encounters"])


def fact_encounters(spark: SparkSession, root: str) -> DataFrame:
    m = models(spark, root)
    return star.fact_encounters(m["stg_encounters"], m["stg_diagnoses"], m["stg_procedures"])


def fact_denials(spark: SparkSession, root: str) -> DataFrame:
    m = models(spark, root)
    return star.fact_denials(m["stg_denials"], m["stg_claims_billing"])


def procedure_cost_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return revenue.procedure_cost_quantiles(models(spark, root)["stg_procedures"])


def claim_audit_sample(spark: SparkSession, root: str, rate: float = 0.01, seed: int = 42) -> DataFrame:
    return revenue.claim_audit_sample(models(spark, root)["stg_claims_billing"], rate, seed)


# Further reports.

def denial_rate_by_week(spark: SparkSession, root: str) -> DataFrame:
    return revenue.denial_rate_by_week(models(spark, root)["stg_claims_billing"])


def parse_failures_by_file(spark: SparkSession, root: str) -> DataFrame:
    return raw_profiles.parse_failures_by_file(RawTables(spark, root))


def denials_by_department(spark: SparkSession, root: str) -> DataFrame:
    m = models(spark, root)
    return revenue.denials_by_department(m["stg_denials"], m["stg_claims_billing"], m["stg_encounters"])


def unbilled_encounter_ageing(spark: SparkSession, root: str) -> DataFrame:
    m = models(spark, root)
    return clinical.unbilled_encounter_ageing(m["stg_encounters"], m["stg_procedures"],
                                              m["stg_claims_billing"])
