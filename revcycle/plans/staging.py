"""Staging layer: typed, normalised, latest version of every raw record.

Each staging table keeps one row per distinct raw key (untrimmed, with null
tokens read as NULL, so all NULL keys form one group): the version with the
newest ``_loaded_at``.  Business columns are trimmed of spaces, null tokens
become NULL, and dates, whole numbers, money and booleans are parsed strictly;
a value that does not parse becomes NULL and its row is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revcycle import schemas
from revcycle.functions import parse
from revcycle.operators.dedup import latest_per_key, latest_per_rare_key

_RULES = {
    schemas.TEXT: parse.clean_text,
    schemas.UPPER: lambda c: F.upper(parse.clean_text(c)),
    schemas.LOWER: lambda c: F.lower(parse.clean_text(c)),
    schemas.DATE: parse.parse_date,
    schemas.WHOLE: parse.parse_whole,
    schemas.MONEY: parse.parse_money,
    schemas.BOOL: parse.parse_bool,
    schemas.LIST: parse.parse_list,
}


def clean_column(column: schemas.Column) -> Column:
    """Expression turning the raw column into its typed staging column."""
    return _RULES[column.rule](F.col(column.raw)).alias(column.name)


def clean_columns(spec: schemas.TableSpec) -> list[Column]:
    return [clean_column(c) for c in spec.columns] + [F.col(c) for c in schemas.LINEAGE]


def stage(raw: DataFrame, spec: schemas.TableSpec) -> DataFrame:
    """Latest version per raw key, then cleaned and typed."""
    latest = latest_per_key(raw, spec.key, spec.raw_columns)
    return latest.select(*clean_columns(spec))


def stage_to_store(raw: DataFrame, spec: schemas.TableSpec) -> DataFrame:
    """The rows of ``stage``, with less shuffled and more read: for tables that are stored whole."""
    return latest_per_rare_key(raw, spec.key, spec.raw_columns).select(*clean_columns(spec))


def stg_patients(raw: DataFrame) -> DataFrame:
    return stage(raw, schemas.PATIENTS)


def stg_providers(raw: DataFrame) -> DataFrame:
    return stage(raw, schemas.PROVIDERS)


def stg_encounters(raw: DataFrame) -> DataFrame:
    return stage(raw, schemas.ENCOUNTERS)


def stg_diagnoses(raw: DataFrame) -> DataFrame:
    return stage(raw, schemas.DIAGNOSES)


def stg_procedures(raw: DataFrame) -> DataFrame:
    return stage(raw, schemas.PROCEDURES)


def stg_claims_billing(raw: DataFrame) -> DataFrame:
    return stage(raw, schemas.CLAIMS)


def stg_denials(raw: DataFrame) -> DataFrame:
    return stage(raw, schemas.DENIALS)


def stg_payments(raw: DataFrame) -> DataFrame:
    return stage(raw, schemas.PAYMENTS)


def stg_appeals(raw: DataFrame) -> DataFrame:
    return stage(raw, schemas.APPEALS)


STAGING_BUILDERS = {
    "stg_patients": ("patients", stg_patients),
    "stg_providers": ("providers", stg_providers),
    "stg_encounters": ("encounters", stg_encounters),
    "stg_diagnoses": ("diagnoses", stg_diagnoses),
    "stg_procedures": ("procedures", stg_procedures),
    "stg_claims_billing": ("claims_and_billing", stg_claims_billing),
    "stg_denials": ("denials", stg_denials),
    "stg_payments": ("payments", stg_payments),
    "stg_appeals": ("appeals", stg_appeals),
}


class Staging:
    """The staging tables over one set of raw tables, built on first use."""

    def __init__(self, raw_tables):
        self.raw = raw_tables
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            raw_name, build = STAGING_BUILDERS[name]
            self._frames[name] = build(self.raw[raw_name])
        return self._frames[name]

    patients = property(lambda self: self["stg_patients"])
    providers = property(lambda self: self["stg_providers"])
    encounters = property(lambda self: self["stg_encounters"])
    diagnoses = property(lambda self: self["stg_diagnoses"])
    procedures = property(lambda self: self["stg_procedures"])
    claims = property(lambda self: self["stg_claims_billing"])
    denials = property(lambda self: self["stg_denials"])
