"""The fifteen revenue models wired together over one set of raw tables.

``RevenueModels`` builds each model on first use from the staging tables, so
a caller asking for the payer scorecard gets one logical plan covering only
the tables it needs.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame

from revcycle import schemas
from revcycle.operators.joins import left_join_few_matches
from revcycle.plans import claims as C
from revcycle.plans import performance as P
from revcycle.plans.staging import STAGING_BUILDERS, Staging, stage_to_store

STAGING_MODELS = tuple(spec.staging for spec in schemas.TABLES)
CLAIM_MODELS = ("claim_payment_summary", "claim_denial_summary", "claim_cycle_times",
                "claim_financials", "claim_journey", "ar_ageing", "provider_performance",
                "payer_performance")
ALL_MODELS = STAGING_MODELS + CLAIM_MODELS

# Models grouped so that each level reads only models of earlier levels.
MODEL_LEVELS = (
    STAGING_MODELS,
    ("claim_payment_summary", "claim_denial_summary", "claim_cycle_times", "claim_journey"),
    ("claim_financials",),
    ("ar_ageing", "provider_performance", "payer_performance"),
)

# Models that no other model reads.
FINAL_MODELS = ("stg_patients", "claim_journey", "ar_ageing", "provider_performance", "payer_performance")


class RevenueModels:
    """Lazily built staging tables and revenue models.

    ``overrides`` lets a caller supply an already stored copy of any model
    (for example the staging tables written by a refresh), so downstream
    models read it instead of recomputing it.
    """

    def __init__(self, raw_tables, overrides: dict[str, DataFrame] | None = None):
        self.staging = Staging(raw_tables)
        self._frames: dict[str, DataFrame] = dict(overrides or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if name in STAGING_BUILDERS:
                self._frames[name] = self.staging[name]
            else:
                self._frames[name] = getattr(self, "_build_" + name)()
        return self._frames[name]

    def materialize(self, store, names=ALL_MODELS, threads: int = 4, unstored=()) -> "RevenueModels":
        """Replace each model by ``store(name, df)``, level by level in dependency order.

        ``store`` writes the model somewhere durable and returns a DataFrame
        reading it back, so later models and checks read the stored rows
        instead of recomputing the lineage.  Models of one level do not read
        each other and are written as concurrent Spark jobs.

        Models in ``unstored`` are built from the stored ones but not written.  For
        a model that is read once, writing costs more than it saves, and a reader
        of few columns then computes only these.
        """
        wanted = set(names)
        for level in MODEL_LEVELS:
            todo = [n for n in level if n in wanted]
            built = {n: self.little_shuffled(n) for n in todo}
            self._frames.update({n: built[n] for n in todo if n in unstored})
            todo = [n for n in todo if n not in unstored]
            with ThreadPoolExecutor(max_workers=max(1, threads)) as pool:
                stored = dict(zip(todo, pool.map(lambda n: store(n, built[n]), todo)))
            self._frames.update(stored)
        return self

    def little_shuffled(self, name: str) -> DataFrame:
        """The model's rows, built to shuffle little where that means reading its inputs more than once."""
        if name in self._frames:
            return self[name]
        if name == "claim_denial_summary" and {"stg_claims_billing", "stg_denials"} <= self._frames.keys():
            return C.claim_denial_summary(self["stg_claims_billing"], self["stg_denials"], left_join_few_matches)
        spec = next((t for t in schemas.TABLES if t.staging == name), None)
        return stage_to_store(self.staging.raw[spec.raw_table], spec) if spec else self[name]

    def _build_primary_diagnosis(self):
        return C.primary_diagnosis(self["stg_diagnoses"])

    def _build_claim_payment_summary(self):
        return C.claim_payment_summary(self["stg_claims_billing"])

    def _build_claim_denial_summary(self):
        return C.claim_denial_summary(self["stg_claims_billing"], self["stg_denials"])

    def _build_claim_cycle_times(self):
        return C.claim_cycle_times(self["stg_claims_billing"], self["stg_encounters"])

    def _build_claim_financials(self):
        return C.claim_financials(self["claim_payment_summary"], self["claim_denial_summary"],
                                  self["claim_cycle_times"])

    def _build_claim_journey(self):
        return C.claim_journey(self["stg_encounters"], self["primary_diagnosis"],
                               self["stg_procedures"], self["stg_claims_billing"])

    def _build_ar_ageing(self):
        return C.ar_ageing(self["claim_financials"], self["stg_claims_billing"])

    def _build_provider_performance(self):
        return P.provider_performance(self["stg_providers"], self["stg_encounters"],
                                      self["claim_financials"])

    def _build_payer_performance(self):
        return P.payer_performance(self["claim_financials"])
