"""Current-version merges and streaming jobs end equal to staging over all rows."""

import random
import tempfile
from collections import Counter

from revcycle import schemas
from revcycle.plans.claims import claim_payment_summary
from revcycle.plans.staging import stg_claims_billing, stg_denials
from revcycle.streaming import current_state
from tests.conftest import data_dir


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def _chunks(df, parts, seed=3):
    """``df`` split into row groups in a shuffled order."""
    chunks = df.randomSplit([1.0] * parts, seed=seed)
    random.Random(seed).shuffle(chunks)
    return chunks


def test_stream_survives_restart_and_late_versions(spark):
    raw = spark.read.parquet(data_dir("odd") + "/claims_and_billing.parquet")
    source = tempfile.mkdtemp(prefix="stream-src-")
    state = tempfile.mkdtemp(prefix="stream-state-")
    chunks = _chunks(raw, 4)
    # The first run sees two files; after more files arrive, the restarted
    # stream continues from its checkpoint.
    for i, chunk in enumerate(chunks[:2]):
        chunk.coalesce(1).write.parquet(f"{source}/part={i:03d}")
    current_state.run_current_table(spark, source, state, schemas.CLAIMS, rollup=current_state.OPEN_BALANCE)
    for i, chunk in enumerate(chunks[2:], start=2):
        chunk.coalesce(1).write.parquet(f"{source}/part={i:03d}")
    table, rollups = current_state.run_current_table(
        spark, source, state, schemas.CLAIMS, rollup=current_state.OPEN_BALANCE,
        max_files_per_trigger=1)
    assert table.batches.latest_version() == len(chunks) - 1  # two files at first, then one a batch
    assert _rows(table.cleaned()) == _rows(stg_claims_billing(raw))
    expected_balance = current_state.open_balance_by_payer(stg_claims_billing(raw))
    assert _rows(rollups.read()) == _rows(expected_balance)


def test_open_balance_counts_each_bill_once(spark):
    raw = spark.read.parquet(data_dir("sf0.001") + "/claims_and_billing.parquet")
    balance = current_state.open_balance_by_payer(stg_claims_billing(raw))
    bills = claim_payment_summary(stg_claims_billing(raw)).count()
    assert balance.agg({"bills": "sum"}).collect()[0][0] == bills


def test_denials_by_week_starts_on_monday(spark):
    raw = spark.read.parquet(data_dir("sf0.001") + "/denials.parquet")
    weeks = current_state.denials_by_week(stg_denials(raw)).collect()
    assert weeks and all(r["week_start"].weekday() == 0 for r in weeks)
