"""Physical plans stay in the JVM and never pair all rows or gather all rows in one window."""

import inspect

import pytest

from revcycle import jobs
from tests.conftest import data_dir

# Jobs that run actions or write while building (loads, refreshes, streams,
# models, checkpointed checks) are covered by their own tests.
ACTING = {"models", "bill_payment_ledger", "marts_refresh", "person_master", "checkpointed_models", "staging_refresh", "revenue_models_refresh",
          "inbound_load", "inbound_load_restart", "claims_upsert_from_inbound",
          "stream_claims_current", "stream_open_balance_by_payer", "stream_denials_by_week",
          "stream_load_monitor", "denial_risk_model", "readmission_risk_model",
          "appeal_success_model", "patient_identity_clusters", "key_duplicates",
          "null_required_values", "unexpected_values", "orphan_references", "quality_report"}
# Rankings of an already limited top-k: their window sees only k rows.
TOP_K = {"top_outstanding_bills", "high_cost_encounters"}
# One-row sides (as-of dates, the initial load time) are joined without keys.
ONE_ROW_SIDES = {"ar_ageing", "ar_ageing_by_payer", "late_arriving_bills",
                 "unbilled_encounter_ageing", "ar_ageing_by_payment_date", "receivables_roll_forward",
                 "denial_root_causes", "deidentified_encounters"}

NAMES = sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
               if fn.__module__ == jobs.__name__ and not name.startswith("_")
               and name not in ACTING)


@pytest.mark.parametrize("name", NAMES)
def test_plan_shape(spark, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                        "MapInPandas", "PythonUDF"):
        assert python_node not in plan
    assert "CartesianProduct" not in plan
    if name not in ONE_ROW_SIDES:
        assert "BroadcastNestedLoopJoin" not in plan
    if name not in TOP_K:
        assert unpartitioned_windows(plan) == []


def unpartitioned_windows(plan: str) -> list:
    """Window specifications whose first item is an ordering, i.e. that have no partition key."""
    found = []
    for part in plan.split("windowspecdefinition(")[1:]:
        first = part.split(",", 1)[0]
        if " ASC" in first or " DESC" in first:
            found.append(first)
    return found


def test_detector_sees_an_unpartitioned_window(spark):
    plan = jobs.top_outstanding_bills(spark, data_dir("sf0.001"))._jdf.queryExecution() \
        .executedPlan().toString()
    assert unpartitioned_windows(plan)
    staged = jobs.stg_claims_billing(spark, data_dir("sf0.001"))._jdf.queryExecution() \
        .executedPlan().toString()
    assert "windowspecdefinition(" in staged and unpartitioned_windows(staged) == []


def test_scans_read_only_needed_columns(spark):
    root = data_dir("sf0.001")
    freshness = jobs.raw_source_freshness(spark, root)._jdf.queryExecution().executedPlan().toString()
    schemas = [line.split("ReadSchema: ", 1)[1].split(",", 2)[:2]
               for line in freshness.splitlines() if "ReadSchema: " in line]
    assert schemas and all(s[0].startswith("struct<_source_file:string") for s in schemas)
    assert all("_loaded_at:timestamp_ntz>" in ",".join(s) for s in schemas)
    variants = jobs.payer_name_variants(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<insurance_provider:string>" in variants
