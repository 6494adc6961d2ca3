"""Extracts for research that identify nobody."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revcycle.functions.pseudonyms import pseudonym
from revcycle.operators.joins import left_join_skip_null_keys

OLDEST = 90


def deidentified_encounters(encounters: DataFrame, patients: DataFrame, claims: DataFrame, pads: DataFrame) -> DataFrame:
    """Every encounter with its patient's demographics and its money, under a pseudonym.

    ``patients`` holds one row per patient_id and ``pads`` the one row of
    ``secret_pads``.  A patient keeps one pseudonym as long as the secret stays.  Ages
    of 90 and over read 90, dates are cut to the year, and ids, names, contacts and
    free text are left out.
    """
    people = patients.select("patient_id", F.when(F.col("age") >= OLDEST, OLDEST).otherwise(F.col("age")).cast("bigint")
                             .alias("age"), "gender", "ethnicity", "insurance_type", "state")
    money = (claims.where(F.col("encounter_id").isNotNull()).groupBy("encounter_id")
             .agg(F.sum("billed_amount").alias("billed"), F.sum("paid_amount").alias("paid")))
    visits = encounters.select("encounter_id", "patient_id", F.year("visit_date").alias("visit_year"), "visit_type",
                               "department", "admission_type", "primary_diagnosis_code", "length_of_stay_days",
                               "is_readmitted")
    known = left_join_skip_null_keys(left_join_skip_null_keys(visits, money, "encounter_id"), people, "patient_id")
    # One row, so broadcasting it is always safe.
    return known.crossJoin(F.broadcast(pads)).select(
        pseudonym(F.col("patient_id")).alias("patient_key"), "age", "gender", "ethnicity", "insurance_type", "state",
        "visit_year", "visit_type", "department", "admission_type", "primary_diagnosis_code", "length_of_stay_days",
        "is_readmitted", *[F.coalesce(c, F.lit(0)).cast("decimal(28,2)").alias(c) for c in ("billed", "paid")])
