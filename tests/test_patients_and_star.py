"""Identity clusters and patient history against brute force; star-schema grains."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from revcycle import jobs
from revcycle.plans.raw_profiles import SCD2_TRACKED
from tests.conftest import data_dir


def _components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return find


def test_identity_clusters_match_union_find(spark):
    root = data_dir("sf0.01")
    patients = jobs.stg_patients(spark, root).where("patient_id IS NOT NULL").collect()
    by_token = defaultdict(set)
    for p in patients:
        if p["email"] is not None:
            by_token[("email", p["email"])].add(p["patient_id"])
        digits = "".join(ch for ch in (p["phone"] or "") if ch.isdigit())
        if len(digits) == 10 and len(set(digits)) > 1:
            by_token[("phone", digits)].add(p["patient_id"])
        first, last = p["first_name"], p["last_name"]
        if p["date_of_birth"] and first is not None and last is not None:
            key = (p["date_of_birth"], last.strip(" ").upper(), first.strip(" ").upper())
            by_token[("person", key)].add(p["patient_id"])
    pairs = [(min(ids), i) for ids in by_token.values() for i in ids]
    find = _components(pairs)
    ids = {p["patient_id"] for p in patients}
    expected_cluster = {i: find(i) for i in ids}
    sizes = Counter(expected_cluster.values())
    got = {r["patient_id"]: (r["cluster_id"], r["cluster_size"])
           for r in jobs.patient_identity_clusters(spark, root).collect()}
    assert got == {i: (c, sizes[c]) for i, c in expected_cluster.items()}
    assert any(size > 1 for size in sizes.values())


def test_scd2_history_matches_brute_force(spark):
    root = data_dir("odd")
    history = jobs.patient_scd2_history(spark, root).collect()
    raw = spark.read.parquet(root + "/patients.parquet")
    from revcycle import schemas
    from revcycle.functions import parse
    from revcycle.operators.dedup import first_per_group, latest_order, without_null_tokens
    from revcycle.plans.staging import clean_columns
    key = parse.raw_key("patient_id")
    versions = first_per_group(without_null_tokens(raw, schemas.PATIENTS.raw_columns).where(key.isNotNull()).withColumn("__k", key),
                               ["__k", "_loaded_at"], latest_order(schemas.PATIENTS.raw_columns)[1:])
    cleaned = versions.select("__k", *clean_columns(schemas.PATIENTS)).collect()
    per_key = defaultdict(list)
    for r in cleaned:
        per_key[r["__k"]].append(r)
    expected = []
    for rows in per_key.values():
        rows.sort(key=lambda r: r["_loaded_at"])
        kept = []
        for r in rows:
            if not kept or any(r[c] != kept[-1][c] for c in SCD2_TRACKED):
                kept.append(r)
        for i, r in enumerate(kept):
            valid_to = kept[i + 1]["_loaded_at"] if i + 1 < len(kept) else None
            expected.append((r["patient_id"], *[r[c] for c in SCD2_TRACKED], r["_loaded_at"],
                             valid_to, valid_to is None))
    assert Counter(tuple(r) for r in history) == Counter(expected)


def test_star_schema_grains(spark):
    root = data_dir("odd")
    for name, key in (("dim_patient", "patient_id"), ("dim_provider", "provider_id"),
                      ("dim_payer", "payer_name")):
        df = getattr(jobs, name)(spark, root)
        assert df.where(F.col(key).isNull()).count() == 0
        assert df.count() == df.select(key).distinct().count()
    assert jobs.fact_claims(spark, root).count() == jobs.stg_claims_billing(spark, root).count()
    assert jobs.fact_denials(spark, root).count() == jobs.stg_denials(spark, root).count()
    assert jobs.fact_encounters(spark, root).count() == jobs.stg_encounters(spark, root).count()


def test_dim_date_is_gapless(spark):
    days = [r["calendar_date"] for r in jobs.dim_date(spark, data_dir("sf0.001")).orderBy("calendar_date").collect()]
    assert all((b - a).days == 1 for a, b in zip(days, days[1:]))


def test_parse_failures_by_file_add_up_to_the_table_profile(spark):
    root = data_dir("odd")
    per_file = jobs.parse_failures_by_file(spark, root).groupBy("table_name").agg(
        F.sum("failed_values").alias("failed"), F.sum("rows").alias("rows")).collect()
    per_table = jobs.parse_failure_profile(spark, root).groupBy("table_name").agg(
        F.sum("failed").alias("failed")).collect()
    freshness = {r["table_name"]: r["row_count"] for r in jobs.raw_source_freshness(spark, root).collect()}
    assert {r["table_name"]: r["failed"] for r in per_file} == \
        {r["table_name"]: r["failed"] for r in per_table}
    assert {r["table_name"]: r["rows"] for r in per_file} == freshness


def test_fact_measures_of_a_claim_with_two_bills_and_two_denials(spark):
    from revcycle import schemas
    from revcycle.plans import star
    from revcycle.plans.staging import stage

    def staged(spec, *rows):
        raw = [tuple(row.get(c) for c in spec.raw_columns) + ("made_up.csv", None) for row in rows]
        return stage(spark.createDataFrame(raw, spec.raw_schema), spec)

    # Made-up records of one claim.
    bill = {"claim_id": "C1", "encounter_id": "E1", "insurance_provider": "Aetna", "claim_billing_date": "10-01-2025"}
    claims = staged(schemas.CLAIMS, bill | {"billing_id": "B1", "billed_amount": "100", "paid_amount": "40"},
                    bill | {"billing_id": "B2", "billed_amount": "50", "paid_amount": "50"})
    denials = staged(schemas.DENIALS, {
        "denial_id": "D1", "claim_id": "C1", "denied_amount": "30", "denial_date": "12-01-2025",
        "appeal_status": "Approved", "appeal_resolution_date": "20-01-2025", "final_outcome": "Written Off"},
        {"denial_id": "D2", "claim_id": "C1", "denied_amount": "20.5"})
    encounters = staged(schemas.ENCOUNTERS, {"encounter_id": "E1", "provider_id": "V1", "visit_date": "05-01-2025"})
    bills = star.fact_claims(claims, denials, encounters).orderBy("billing_id").collect()
    assert [(r["billing_id"], r["provider_id"], float(r["outstanding_amount"]), r["denial_count"],
             float(r["denied_amount"]), r["days_visit_to_billing"]) for r in bills] == [
        ("B1", "V1", 60.0, 2, 50.5, 5), ("B2", "V1", 0.0, 2, 50.5, 5)]
    facts = star.fact_denials(denials, claims).orderBy("denial_id").collect()
    assert [(r["denial_id"], r["payer_name"], r["days_to_resolution"], r["is_appeal_won"], r["is_written_off"])
            for r in facts] == [("D1", "AETNA", 8, True, True), ("D2", "AETNA", None, None, None)]
