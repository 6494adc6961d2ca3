"""Payments, receivables, denial causes and the research extract on small made-up records."""

import datetime as dt
import hashlib
import hmac
import random
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from revcycle import jobs, schemas
from revcycle.functions.pseudonyms import make_secret, pseudonym, secret_pads
from revcycle.plans import receivables, star
from revcycle.plans.claims import claim_payment_summary
from revcycle.plans.staging import stage
from tests.conftest import data_dir


def raw(spark, spec, *rows):
    """Raw rows of a table; `at` is the day of January 2025 on which a row was loaded."""
    return spark.createDataFrame(
        [tuple(r.get(c) for c in spec.raw_columns) + ("made_up.csv", dt.datetime(2025, 1, r.get("at", 1))) for r in rows],
        spec.raw_schema)


def staged(spark, spec, *rows):
    return stage(raw(spark, spec, *rows), spec)


def bill(number, billed, paid="0", payer="Aetna", **more):
    return {"billing_id": number, "billed_amount": billed, "paid_amount": paid, "insurance_provider": payer,
            "claim_billing_date": "10-01-2025"} | more


def payment(number, bill_id, amount, date="11-01-2025"):
    return {"payment_id": number, "billing_id": bill_id, "payment_amount": amount, "payment_date": date}


def money(*values):
    return tuple(Decimal(str(v)) for v in values)


def test_roll_forward_follows_a_bill_between_payers(spark):
    rows = raw(spark, schemas.CLAIMS, bill("B1", "100", at=1), bill("B2", "20", payer=None, at=1),
               bill("B1", "90", payer="Cigna", at=3), bill("B3", "5", at=5), bill("B3", "5", at=5))
    found = receivables.receivables_roll_forward(rows).orderBy("loaded_at", "payer_name").collect()
    assert [(r.loaded_at.day, r.payer_name, *map(int, tuple(r)[2:])) for r in found] == [
        (1, None, 0, 1, 20, 0, 20), (1, "AETNA", 0, 1, 100, 0, 100),
        (3, None, 20, 0, 0, 0, 20), (3, "AETNA", 100, 0, 0, -100, 0), (3, "CIGNA", 0, 0, 0, 90, 90),
        (5, None, 20, 0, 0, 0, 20), (5, "AETNA", 0, 1, 5, 0, 5), (5, "CIGNA", 90, 0, 0, 0, 90)]


def test_roll_forward_closes_at_the_present_balance(spark):
    root = data_dir("odd")
    flow = jobs.receivables_roll_forward(spark, root)
    last = flow.agg(F.max("loaded_at")).first()[0]
    closing = {r.payer_name: r.closing for r in flow.where(F.col("loaded_at") == last).collect()}
    today = jobs.claim_payment_summary(spark, root).groupBy("payer_name").agg(F.sum("outstanding_amount").alias("s"))
    assert {p: c for p, c in closing.items() if c} == {r.payer_name: r.s for r in today.collect() if r.s}


def test_each_bill_has_one_bottleneck(spark):
    claims = staged(spark, schemas.CLAIMS, *[bill(f"B{i}", "10", claim_id=f"C{i}", encounter_id="E1") for i in range(5)],
                    bill("B5", "10", "10", claim_id="C0"), bill("B6", "10", claim_status="Denied"))
    denials = staged(spark, schemas.DENIALS,
                     *[{"denial_id": f"D{i}{k}", "claim_id": f"C{i}"} | more for i, more in enumerate([
                         {"final_outcome": "Written off", "appeal_status": "Pending"}, {"appeal_status": "pending"}, {}])
                       for k in range(2)], {"denial_id": "D9"})
    visits = staged(spark, schemas.ENCOUNTERS, {"encounter_id": "E1", "department": "Surgery"},
                    {"encounter_id": " E1", "department": "Cardiology"})
    found = receivables.revenue_bottlenecks(claim_payment_summary(claims), denials, visits).collect()
    assert {(r.department, r.stage, r.bills, int(r.outstanding)) for r in found} == {
        ("Cardiology", "written_off", 1, 10), ("Cardiology", "in_appeal", 1, 10), ("Cardiology", "denied", 1, 10),
        ("Cardiology", "awaiting_payment", 2, 20), (None, "settled", 1, 0), (None, "denied", 1, 10)}


def test_root_causes_count_each_bill_once_per_value(spark):
    claims = staged(spark, schemas.CLAIMS, bill("B1", "1", encounter_id="E1", claim_status="Denied"),
                    bill("B2", "1", encounter_id="E1", claim_status="Paid"), bill("B3", "1", claim_status="Paid"),
                    bill("B4", "1", claim_status="Pending"))
    visits = staged(spark, schemas.ENCOUNTERS, {"encounter_id": "E1", "department": "Surgery", "visit_date": "01-12-2024"})
    codes = staged(spark, schemas.DIAGNOSES, *[{"diagnosis_id": f"G{i}", "encounter_id": "E1", "diagnosis_code": c}
                                               for i, c in enumerate(["i10", "I10", "J45", None])])
    rows = {(r.factor, r.value): (r.bills, r.denied_bills, float(r.denial_rate), float(r.lift))
            for r in receivables.denial_root_causes(claims, visits, codes).collect()}
    assert rows["diagnosis_code", "I10"] == rows["diagnosis_code", "J45"] == rows["billing_delay", "31-60"] == (2, 1, 0.5, 1.5)
    assert rows["payer_name", "AETNA"] == (3, 1, 0.3333, 1.0) and rows["diagnosis_code", None] == (1, 0, 0.0, 0.0)
    assert rows["visit_type", None] == (3, 1, 0.3333, 1.0)


def test_pseudonyms_are_keyed_and_leave_no_trace_of_the_secret(spark):
    path = tempfile.mkdtemp(prefix="secret-") + "/key"
    make_secret(spark, path)
    with open(path, "rb") as fh:
        secret = fh.read()
    make_secret(spark, path)                    # an existing secret stays
    key = hashlib.sha256(secret).digest()
    ids = spark.createDataFrame([("PAT1",), ("Ünal",), ("",), (None,)], "id string")
    named = ids.crossJoin(secret_pads(spark, path)).select("id", pseudonym(F.col("id")).alias("key"))
    assert {r.id: r.key for r in named.collect()} == {
        i: i if i is None else hmac.new(key, i.encode(), hashlib.sha256).hexdigest() for i in ("PAT1", "Ünal", "", None)}
    plan = named._jdf.queryExecution().toString()
    assert secret.decode() not in plan and key.hex() not in plan.lower()


def test_research_extract_keeps_visits_together_and_names_nobody(spark):
    root = data_dir("odd")
    visits = jobs.stg_encounters(spark, root).collect()
    found = jobs.deidentified_encounters(spark, root)
    rows = found.collect()
    assert len(rows) == len(visits)
    assert len({r.patient_key for r in rows}) == len({r.patient_id for r in visits})
    assert max(r.age or 0 for r in rows) <= 90
    people = {v for r in jobs.stg_patients(spark, root).collect()
              for v in (r.patient_id, r.last_name, r.email, r.phone, r.address) if v and len(v) > 3}
    people |= {v for r in visits for v in (r.encounter_id, r.reason_for_visit) if v}
    # 'Null' is delivered as text in any column.
    assert (people & {v for r in rows for v in r}) <= {"Null"}
    assert {tuple(r) for r in jobs.deidentified_encounters(spark, root).collect()} == {tuple(r) for r in rows}


def test_encounter_facts_keep_every_row_and_add_up_measures(spark):
    visits = staged(spark, schemas.ENCOUNTERS, {"encounter_id": "E1", "diagnosis_code": "Z00"}, {"encounter_id": " E1"},
                    {"encounter_id": None, "diagnosis_code": "Z01"}, {"encounter_id": "E2", "diagnosis_code": "Z02"})
    codes = staged(spark, schemas.DIAGNOSES, *[
        {"diagnosis_id": f"G{i}", "encounter_id": e, "diagnosis_code": c, "primary_flag": p, "chronic_flag": "yes"}
        for i, (e, c, p) in enumerate([("E1", "I10", "yes"), ("E1", "J45", "no"), (None, "K21", "yes")])])
    work = staged(spark, schemas.PROCEDURES, *[{"procedure_id": f"R{i}", "encounter_id": e, "procedure_cost": c}
                                               for i, (e, c) in enumerate([("E1", "10"), ("E1", "2.5"), ("E2", "x")])])
    rows = [(r.encounter_id, r.primary_diagnosis_code, r.diagnosis_count, r.chronic_diagnosis_count, r.procedure_count,
             float(r.total_procedure_cost)) for r in star.fact_encounters(visits, codes, work).collect()]
    assert sorted(rows, key=str) == sorted([("E1", "I10", 2, 2, 2, 12.5)] * 2 + [
        (None, "Z01", 0, 0, 0, 0.0), ("E2", "Z02", 0, 0, 1, 0.0)], key=str)
