"""Staging rules on small hand-built raw rows, including odd ones."""

import datetime as dt
from decimal import Decimal

from revcycle import schemas
from revcycle.plans import quality
from revcycle.plans.staging import stg_claims_billing

T1 = dt.datetime(2025, 3, 28, 6, 0)
T2 = dt.datetime(2025, 4, 2, 6, 0)


def _claims(spark, rows):
    """Raw claims rows given as (billing_id, payer, billed, status, file, loaded_at)."""
    full = [(b, "PAT1", "ENC1", payer, "Insurance", "CLM1", "05-03-2025", billed, "10", status, None, f, t)
            for b, payer, billed, status, f, t in rows]
    return spark.createDataFrame(full, schemas.CLAIMS.raw_schema)


def test_latest_version_ties_and_keys(spark):
    # Made-up bills: a corrected version, a padded twin, null-token keys and a tie.
    raw = _claims(spark, [
        ("B1", "acme", "100", "Paid", "f1.csv", T1),
        ("B1", "ACME ", "120", "Denied", "f2.csv", T2),       # newer version wins
        (" B1", "other", "1", "Paid", "f1.csv", T1),          # padded twin stays apart
        ("B2", "x", "5", "Paid", "a.csv", T2),
        ("B2", "y", "6", "Paid", "b.csv", T2),                # tie: later file name wins
        ("B3", "p", "7", "Paid", "c.csv", T1),
        ("B3", "q", "7", "Paid", "c.csv", T1),                # full tie: larger raw value wins
        ("NULL", "n1", "1", "Paid", "c.csv", T1),
        ("", "n2", "2", "Paid", "c.csv", T2),                 # null tokens and NULL: one group
        (None, "n3", "3", "Paid", "c.csv", T1),
    ])
    got = sorted(((r["billing_id"] or "~"), r["payer_name"], r["billed_amount"], r["claim_status"],
                  r["_source_file"]) for r in stg_claims_billing(raw).collect())
    assert got == [
        ("B1", "ACME", Decimal("120.00"), "DENIED", "f2.csv"),
        ("B1", "OTHER", Decimal("1.00"), "PAID", "f1.csv"),
        ("B2", "Y", Decimal("6.00"), "PAID", "b.csv"),
        ("B3", "Q", Decimal("7.00"), "PAID", "c.csv"),
        ("~", "N2", Decimal("2.00"), "PAID", "c.csv"),
    ]


def test_tabs_are_kept_and_bad_values_become_null(spark):
    # Made-up bill with a tab-prefixed payer, a money value with a currency sign and a bad date.
    raw = spark.createDataFrame(
        [("B9", "P", "E", "\tAcme", "card", "C", "31-02-2025", "$5", "1e3", "paid", " late ", "f.csv", T1)],
        schemas.CLAIMS.raw_schema)
    row = stg_claims_billing(raw).collect()[0]
    assert row["payer_name"] == "\tACME"
    assert row["claim_billing_date"] is None and row["billed_amount"] is None
    assert row["paid_amount"] == Decimal("1000.00") and row["denial_reason"] == "late"


def test_fanout_guard_reports_claims_beyond_any_bigint(spark):
    bills = spark.range(3_000_000).selectExpr("'placeholder' as claim_id", "'E1' as encounter_id")
    encounters = spark.createDataFrame([("E1",)], "encounter_id string")
    found = quality.claim_fanout_guard(bills, spark.createDataFrame([], "claim_id string"), encounters).collect()
    assert [(r["bills"], r["financial_rows"]) for r in found] == [(3_000_000, 2 ** 63 - 1)]
