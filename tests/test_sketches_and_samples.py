"""Approximate counts and quantiles within their stated error, and exact-size audit samples."""

import math
from collections import defaultdict

from pyspark.sql import functions as F

from revcycle import jobs
from revcycle.plans import revenue
from revcycle.plans.staging import stg_claims_billing
from tests.conftest import data_dir


def test_approx_patients_within_error(spark):
    root = data_dir("sf0.1")
    approx = {r["payer_name"]: r["approx_patients"]
              for r in jobs.approx_patients_by_payer(spark, root).collect()}
    claims = jobs.stg_claims_billing(spark, root)
    exact = {r["payer_name"]: r["n"] for r in
             claims.groupBy("payer_name").agg(F.count_distinct("patient_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for payer, n in exact.items():
        allowed = 0.05 * n if n >= 1000 else max(0.05 * n, 10)
        assert abs(approx[payer] - n) <= allowed, payer


def _rank_ok(values, got, q):
    n = len(values)
    target = math.ceil(q * n)
    lo = sum(1 for v in values if v < got) + 1
    hi = sum(1 for v in values if v <= got)
    return got in values and lo - 0.01 * n <= target + 1e-9 and hi + 0.01 * n >= target - 1e-9


def test_billing_lag_quantiles_rank_error(spark):
    root = data_dir("sf0.01")
    got = {r["payer_name"]: r for r in jobs.billing_lag_quantiles(spark, root).collect()}
    values = defaultdict(list)
    for r in jobs.stg_claims_billing(spark, root).join(
            jobs.stg_encounters(spark, root).select("encounter_id", "visit_date"),
            "encounter_id").collect():
        if r["claim_billing_date"] and r["visit_date"]:
            values[r["payer_name"]].append((r["claim_billing_date"] - r["visit_date"]).days)
    for payer, vals in values.items():
        row = got[payer]
        assert row["n"] == len(vals)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(vals, row[col], q), (payer, col)


def test_procedure_cost_quantiles_rank_error(spark):
    root = data_dir("sf0.01")
    got = {r["procedure_code"]: r for r in jobs.procedure_cost_quantiles(spark, root).collect()}
    values = defaultdict(list)
    for r in jobs.stg_procedures(spark, root).where("procedure_cost IS NOT NULL").collect():
        values[r["procedure_code"]].append(r["procedure_cost"])
    assert got.keys() == values.keys()
    for code, vals in values.items():
        assert got[code]["n"] == len(vals)
        assert _rank_ok(vals, got[code]["median_cost"], 0.5)
        assert _rank_ok(vals, got[code]["p95_cost"], 0.95)


def test_audit_sample_size_and_reproducibility(spark):
    raw = spark.read.parquet(data_dir("sf0.01") + "/claims_and_billing.parquet")
    claims = stg_claims_billing(raw)
    sample = revenue.claim_audit_sample(claims, rate=0.05, seed=11)
    rows = sorted(tuple(r) for r in sample.collect())
    per_payer = defaultdict(int)
    for r in claims.collect():
        per_payer[r["payer_name"]] += 1
    drawn = defaultdict(int)
    for r in rows:
        drawn[r[2]] += 1
    for payer, b in per_payer.items():
        assert drawn[payer] == math.ceil(0.05 * b), payer
    bills = {tuple(r) for r in claims.select(*revenue.AUDIT_COLUMNS).collect()}
    assert set(rows) <= bills
    shuffled = revenue.claim_audit_sample(claims.repartition(7), rate=0.05, seed=11)
    assert sorted(tuple(r) for r in shuffled.collect()) == rows
    other = revenue.claim_audit_sample(claims, rate=0.05, seed=12)
    assert sorted(tuple(r) for r in other.collect()) != rows


def test_sample_size_is_exact_for_any_rate(spark):
    from revcycle.operators.sampling import sample_per_group
    rows = spark.range(100).withColumn("g", F.lit("a"))
    for rate, size in ((0.07, 7), (0.14, 14), (0.071, 8), (1.0, 100)):
        assert sample_per_group(rows, "g", rate, seed=1).count() == size
