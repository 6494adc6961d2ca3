"""Declared layout of the landing tables and their cleaning rules.

One spec per entity drives the CSV header check, the load and the staging
layer.  Raw columns are listed in delivered file order; every raw column is
text, and each raw table adds ``_source_file`` and ``_loaded_at``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

LINEAGE = ("_source_file", "_loaded_at")

# Cleaning rules for a staging column.
TEXT, UPPER, LOWER, DATE, WHOLE, MONEY, BOOL = "text", "upper", "lower", "date", "whole", "money", "bool"
LIST = "list"
TYPED_RULES = (DATE, WHOLE, MONEY, BOOL)


@dataclass(frozen=True)
class Column:
    name: str       # staging name
    raw: str        # raw (delivered) name
    rule: str = TEXT


@dataclass(frozen=True)
class TableSpec:
    raw_table: str
    staging: str
    key: str                  # raw key column
    raw_columns: tuple        # delivered column order
    columns: tuple            # staging columns in output order

    @property
    def raw_schema(self) -> T.StructType:
        fields = [T.StructField(c, T.StringType()) for c in self.raw_columns]
        fields += [T.StructField("_source_file", T.StringType()),
                   T.StructField("_loaded_at", T.TimestampNTZType())]
        return T.StructType(fields)

    def typed_columns(self):
        return [c for c in self.columns if c.rule in TYPED_RULES]


def _spec(raw_table, staging, key, raw_columns, columns):
    cols = tuple(Column(*c) for c in columns)
    return TableSpec(raw_table, staging, key, tuple(raw_columns), cols)


PATIENTS = _spec(
    "patients", "stg_patients", "patient_id",
    ("patient_id", "first_name", "last_name", "dob", "age", "gender", "ethnicity", "insurance_type",
     "marital_status", "address", "city", "state", "zip", "phone", "email", "registration_date"),
    [("patient_id", "patient_id"), ("first_name", "first_name"), ("last_name", "last_name"),
     ("date_of_birth", "dob", DATE), ("age", "age", WHOLE), ("gender", "gender", UPPER),
     ("ethnicity", "ethnicity", UPPER), ("insurance_type", "insurance_type", UPPER),
     ("marital_status", "marital_status", UPPER), ("address", "address"), ("city", "city"),
     ("state", "state", UPPER), ("zip_code", "zip"), ("phone", "phone"), ("email", "email", LOWER),
     ("registration_date", "registration_date", DATE)])

PROVIDERS = _spec(
    "providers", "stg_providers", "provider_id",
    ("provider_id", "name", "department", "specialty", "npi", "inhouse", "location",
     "years_experience", "contact_info", "email"),
    [("provider_id", "provider_id"), ("provider_name", "name"), ("department", "department"),
     ("specialty", "specialty"), ("npi", "npi"), ("is_inhouse", "inhouse", BOOL),
     ("location_state", "location", UPPER), ("years_experience", "years_experience", WHOLE),
     ("contact_info", "contact_info"), ("email", "email", LOWER)])

ENCOUNTERS = _spec(
    "encounters", "stg_encounters", "encounter_id",
    ("encounter_id", "patient_id", "provider_id", "visit_date", "visit_type", "department",
     "reason_for_visit", "diagnosis_code", "admission_type", "discharge_date", "length_of_stay",
     "status", "readmitted_flag"),
    [("encounter_id", "encounter_id"), ("patient_id", "patient_id"), ("provider_id", "provider_id"),
     ("visit_date", "visit_date", DATE), ("visit_type", "visit_type", UPPER),
     ("department", "department"), ("reason_for_visit", "reason_for_visit"),
     ("primary_diagnosis_code", "diagnosis_code"), ("admission_type", "admission_type", UPPER),
     ("discharge_date", "discharge_date", DATE), ("length_of_stay_days", "length_of_stay", WHOLE),
     ("encounter_status", "status", UPPER), ("is_readmitted", "readmitted_flag", BOOL)])

DIAGNOSES = _spec(
    "diagnoses", "stg_diagnoses", "diagnosis_id",
    ("diagnosis_id", "encounter_id", "diagnosis_code", "diagnosis_description", "primary_flag",
     "chronic_flag"),
    [("diagnosis_id", "diagnosis_id"), ("encounter_id", "encounter_id"),
     ("diagnosis_code", "diagnosis_code", UPPER), ("diagnosis_description", "diagnosis_description"),
     ("is_primary_diagnosis", "primary_flag", BOOL), ("is_chronic", "chronic_flag", BOOL)])

PROCEDURES = _spec(
    "procedures", "stg_procedures", "procedure_id",
    ("procedure_id", "encounter_id", "procedure_code", "procedure_description", "procedure_date",
     "provider_id", "procedure_cost"),
    [("procedure_id", "procedure_id"), ("encounter_id", "encounter_id"),
     ("procedure_code", "procedure_code"), ("procedure_description", "procedure_description"),
     ("procedure_date", "procedure_date", DATE), ("provider_id", "provider_id"),
     ("procedure_cost", "procedure_cost", MONEY)])

CLAIMS = _spec(
    "claims_and_billing", "stg_claims_billing", "billing_id",
    ("billing_id", "patient_id", "encounter_id", "insurance_provider", "payment_method", "claim_id",
     "claim_billing_date", "billed_amount", "paid_amount", "claim_status", "denial_reason"),
    [("billing_id", "billing_id"), ("patient_id", "patient_id"), ("encounter_id", "encounter_id"),
     ("payer_name", "insurance_provider", UPPER), ("payment_method", "payment_method", UPPER),
     ("claim_id", "claim_id"), ("claim_billing_date", "claim_billing_date", DATE),
     ("billed_amount", "billed_amount", MONEY), ("paid_amount", "paid_amount", MONEY),
     ("claim_status", "claim_status", UPPER), ("denial_reason", "denial_reason")])

DENIALS = _spec(
    "denials", "stg_denials", "denial_id",
    ("claim_id", "denial_id", "denial_reason_code", "denial_reason_description", "denied_amount",
     "denial_date", "appeal_filed", "appeal_status", "appeal_resolution_date", "final_outcome"),
    [("claim_id", "claim_id"), ("denial_id", "denial_id"),
     ("denial_reason_code", "denial_reason_code", UPPER),
     ("denial_reason_description", "denial_reason_description"),
     ("denied_amount", "denied_amount", MONEY), ("denial_date", "denial_date", DATE),
     ("is_appeal_filed", "appeal_filed", BOOL), ("appeal_status", "appeal_status", UPPER),
     ("appeal_resolution_date", "appeal_resolution_date", DATE),
     ("final_outcome", "final_outcome", UPPER)])

PAYMENTS = _spec(
    "payments", "stg_payments", "payment_id",
    ("payment_id", "billing_id", "payment_date", "payment_amount", "payment_source"),
    [("payment_id", "payment_id"), ("billing_id", "billing_id"), ("payment_date", "payment_date", DATE),
     ("payment_amount", "payment_amount", MONEY), ("payment_source", "payment_source", UPPER)])

APPEALS = _spec(
    "appeals", "stg_appeals", "appeal_id",
    ("appeal_id", "denial_id", "filed_date", "appeal_level", "documents", "peer_review", "filed_by"),
    [("appeal_id", "appeal_id"), ("denial_id", "denial_id"), ("filed_date", "filed_date", DATE),
     ("appeal_level", "appeal_level", UPPER), ("documents", "documents", LIST),
     ("is_peer_reviewed", "peer_review", BOOL), ("filed_by", "filed_by", UPPER)])

# The tables that are delivered and loaded together, in load order.
TABLES = (PATIENTS, PROVIDERS, ENCOUNTERS, DIAGNOSES, PROCEDURES, CLAIMS, DENIALS)
BY_RAW = {t.raw_table: t for t in TABLES}

# Payments and appeals reach their landing tables by another way.
POSTED_TABLES = (PAYMENTS, APPEALS)
