"""Refresh runs store what the models compute; risk models meet their held-out quality."""

import tempfile
from collections import Counter

import pyarrow.dataset as ds
import pytest
from pyspark.errors import AnalysisException

from revcycle import jobs
from revcycle.plans import quality, refresh, risk
from revcycle.plans.models import ALL_MODELS
from revcycle.sources.raw import RawTables
from revcycle.sources.store import ModelStore, ScratchTables
from tests.conftest import data_dir


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_revenue_models_refresh_stores_all_models(spark):
    root = data_dir("odd")
    store = ModelStore(spark, tempfile.mkdtemp(prefix="models-"), "dev")
    counts, report = refresh.revenue_models_refresh(spark, RawTables(spark, root), store)
    counts = {r["model"]: r["row_count"] for r in counts.collect()}
    assert set(counts) == set(ALL_MODELS)
    for name in ("stg_claims_billing", "claim_financials", "payer_performance"):
        stored = spark.table(f"dev_{name}")
        assert _rows(stored) == _rows(getattr(jobs, name)(spark, root))
        assert counts[name] == stored.count()
    assert report.count() == 48
    again = ModelStore(spark, tempfile.mkdtemp(prefix="models-"), "dev")
    counts2, _ = refresh.revenue_models_refresh(spark, RawTables(spark, root), again)
    assert {r["model"]: r["row_count"] for r in counts2.collect()} == counts


def test_staging_refresh_counts(spark):
    root = data_dir("sf0.001")
    store = ModelStore(spark, tempfile.mkdtemp(prefix="staging-"), "prod")
    got = {r["model"]: r["row_count"] for r in refresh.staging_refresh(spark, RawTables(spark, root), store).collect()}
    assert got["stg_claims_billing"] == jobs.stg_claims_billing(spark, root).count()
    assert spark.table("prod_stg_patients").count() == got["stg_patients"]


def test_risk_models_meet_heldout_quality(spark):
    root = data_dir("sf0.01")
    m = jobs.models(spark, root)
    store = ScratchTables(spark, tempfile.mkdtemp(prefix="risk-"))
    denial = risk.denial_risk_model(m["stg_claims_billing"], m["stg_encounters"], m["stg_diagnoses"],
                                    m["stg_procedures"], m["stg_patients"], store=store)
    assert denial.heldout_auc >= 0.62
    probs = [r["denial_probability"] for r in denial.scores.collect()]
    assert probs and all(0.0 <= p <= 1.0 for p in probs)
    readmit = risk.readmission_risk_model(m["stg_encounters"], m["stg_diagnoses"],
                                          m["stg_procedures"], m["stg_patients"], store=store)
    assert readmit.heldout_auc >= 0.64


@pytest.mark.parametrize("model", ["denial_risk_model", "readmission_risk_model"])
def test_risk_features_are_joined_once(spark, model):
    m, folder, read = jobs.models(spark, data_dir("sf0.001")), tempfile.mkdtemp(prefix="risk-"), {}
    scratch = ScratchTables(spark, folder)

    def store(name, df):
        read[name] = df.inputFiles()
        return scratch(name, df)
    tables = ("stg_encounters", "stg_diagnoses", "stg_procedures", "stg_patients")
    first = ("stg_claims_billing",) if model == "denial_risk_model" else ()
    getattr(risk, model)(*[m[name] for name in first + tables], store=store)
    features = next(files for name, files in read.items() if name.endswith("_features"))
    assert features and all(folder in path for path in features)


def test_risk_rows_stay_in_place_for_label_rates(spark):
    m, plans, read = jobs.models(spark, data_dir("sf0.001")), {}, {}
    scratch = ScratchTables(spark, tempfile.mkdtemp(prefix="risk-"))

    def store(name, df):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        read[name] = df.inputFiles()
        return scratch(name, df)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "32k")
    try:
        risk.readmission_risk_model(m["stg_encounters"], m["stg_diagnoses"], m["stg_procedures"], m["stg_patients"], store=store)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin" not in plans["readmission_probability_features"]
    assert not any("encounters.parquet" in path for path in read["readmission_probability_rows"])  # cleaned once, then stored


@pytest.mark.parametrize("report", ["null_required_values", "key_duplicates"])
def test_models_read_once_are_not_written(spark, report):
    root = data_dir("odd")
    got = getattr(jobs, report)(spark, root)
    assert not [path for path in got.inputFiles() if "/claim_journey/" in path or "/stg_patients/" in path]
    stored = getattr(quality, report)(jobs.checkpointed_models(spark, root))
    assert sorted(map(str, got.collect())) == sorted(map(str, stored.collect()))


def test_marts_are_replaced_together(spark):
    root = data_dir("odd")
    tables = ("dim_patient", "dim_provider", "dim_payer", "dim_date", "fact_claims", "fact_encounters", "fact_denials")
    folder = tempfile.mkdtemp(prefix="marts-")

    def refresh_marts(from_root):
        store = ModelStore(spark, folder, "dev", "marts")
        return {r["model"]: r["row_count"] for r in refresh.marts_refresh(spark, RawTables(spark, from_root), store).collect()}

    def stored():
        return {name: spark.table(f"revcycle_dev_marts.{name}").count() for name in tables}
    first = refresh_marts(root)
    assert first == stored() == refresh_marts(root)
    for fact, source in (("fact_claims", "stg_claims_billing"), ("fact_encounters", "stg_encounters"),
                         ("fact_denials", "stg_denials")):
        assert first[fact] == getattr(jobs, source)(spark, root).count()
    # A refresh that fails on its way leaves the old set.
    broken = ModelStore(spark, folder, "dev", "marts")
    broken.materialize("dim_payer", spark.range(3))
    with pytest.raises(AnalysisException):
        refresh.marts_refresh(spark, {**RawTables(spark, root).all(), "denials": spark.range(1)}, broken)
    assert stored() == first
    assert refresh_marts(data_dir("sf0.001")) == stored() != first


def test_stored_models_are_catalog_tables(spark):
    root = data_dir("sf0.001")
    store = ModelStore(spark, tempfile.mkdtemp(prefix="catalog-"), "prod")
    refresh.staging_refresh(spark, RawTables(spark, root), store)
    assert spark.table("revcycle_prod.stg_denials").count() == jobs.stg_denials(spark, root).count()
    again = ModelStore(spark, tempfile.mkdtemp(prefix="catalog-"), "prod")
    refresh.staging_refresh(spark, RawTables(spark, root), again)
    assert spark.table("revcycle_prod.stg_denials").count() == jobs.stg_denials(spark, root).count()


def test_stored_tables_are_compressed_well(spark):
    folder = tempfile.mkdtemp(prefix="stored-")
    store = ModelStore(spark, folder, "dev")
    store.materialize("numbers", spark.range(9))
    ScratchTables(spark, folder)("numbers", spark.range(9))
    files = list(ds.dataset(folder, format="parquet").get_fragments())
    assert len(files) >= 2 and {f.metadata.row_group(0).column(0).compression for f in files if f.metadata.num_rows} == {"ZSTD"}


def test_models_to_store_rank_repeated_keys_only(spark):
    plans = {}

    def store(name, df):
        plans[name] = df._jdf.queryExecution().optimizedPlan().toString()
        return df
    models = jobs.models(spark, data_dir("odd")).materialize(store, ("stg_claims_billing", "stg_denials", "claim_denial_summary"))
    assert all("getbit" in plan for plan in plans.values())
    for name in plans:
        assert _rows(models[name]) == _rows(jobs.models(spark, data_dir("odd"))[name])
