"""Risk models: denial of new bills, readmission after an encounter, approval of an appeal.

Features are built with DataFrame joins and aggregations over the staging
tables, using only facts known when the scored event happens.  Models are
Spark ML pipelines (indexing, assembly, gradient-boosted trees) trained on
events before a cut-off date and evaluated on the labelled events after it;
the area under the ROC curve on those held-out events is reported with the
scores.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcycle.operators.dedup import first_per_group
from revcycle.operators.ordered import with_previous
from revcycle.session import ensure_checkpoint_dir
from revcycle.sources.store import ScratchTables

DEFAULT_CUTOFF = "2025-03-01"


@dataclass
class RiskScores:
    scores: DataFrame          # id column and probability
    heldout_auc: float | None  # area under ROC on labelled scored rows
    train_rows: int
    scored_rows: int

    def report(self, model: str) -> DataFrame:
        spark = SparkSession.getActiveSession()
        return spark.createDataFrame(
            [(model, self.train_rows, self.scored_rows, self.heldout_auc)],
            "model string, train_rows bigint, scored_rows bigint, heldout_auc double")


def _norm(c):
    return F.upper(F.trim(F.col(c)))


def fit_and_score(frame: DataFrame, id_col: str, label_col: str, date_col: str, cutoff: str,
                  categorical: list[str], numeric: list[str], probability_col: str,
                  encoded: list[str] = (), max_iter: int = 30, max_depth: int = 4,
                  seed: int = 7, smoothing: float = 20.0, store=None,
                  learner: str = "gbt") -> RiskScores:
    """Train on labelled rows dated before ``cutoff``; score every row dated on or after it.

    ``categorical`` columns are indexed as categories; ``encoded`` columns
    (many distinct values, such as provider or diagnosis code) become the
    smoothed label rate of their value among the training rows only, so no
    held-out label leaks into the features.  ``store`` (name, df) -> df, if
    given, writes the rows once before their label rates are taken, the rates,
    and the rows once more with them, so that no rate, training, scoring or evaluation recomputes
    the feature joins.
    """
    before = F.col(date_col) < F.lit(cutoff).cast("date")
    after = F.col(date_col) >= F.lit(cutoff).cast("date")
    base = frame.select(
        id_col, date_col, F.col(label_col).cast("double").alias("label"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("<none>")).alias(f"cat_{c}")
          for c in list(categorical) + list(encoded)],
        # One column for all numbers and their missing marks, as wide rows are slow to pass on.
        F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(-1.0)) for c in numeric],
                *[F.col(c).isNull().cast("double") for c in numeric]).alias("numbers"),
        before.alias("__train"), after.alias("__score"))
    if store is not None:
        base = store(f"{probability_col}_rows", base)
    training = base.where(F.col("__train") & F.col("label").isNotNull())
    prior = F.lit(training.agg(F.avg("label")).first()[0]).cast("double")
    for c in encoded:
        # One row per distinct value of the column: bounded by its code list.
        rates = (training.groupBy(f"cat_{c}").agg(F.sum("label").alias("s"), F.count(F.lit(1)).alias("n"))
                 .select(f"cat_{c}", ((F.col("s") + F.lit(smoothing) * prior)
                                      / (F.col("n") + F.lit(smoothing))).alias(f"rate_{c}")))
        if store is not None:
            # Once a table's size is known, a short one is sent to the rows and they aren't shuffled.
            rates = store(f"{probability_col}_rates_{c}", rates)
        base = base.join(rates, f"cat_{c}", "left").withColumn(f"rate_{c}", F.coalesce(f"rate_{c}", prior)).drop(f"cat_{c}")
    base = base.withColumn("numbers", array_to_vector("numbers"))
    if store is not None:
        base = store(f"{probability_col}_features", base)
    train = base.where(F.col("__train") & F.col("label").isNotNull())
    score = base.where(F.col("__score"))
    indexers = [StringIndexer(inputCol=f"cat_{c}", outputCol=f"idx_{c}", handleInvalid="keep")
                for c in categorical]
    if learner == "logistic":
        # One-hot categories and log-scaled counts for a linear model.
        encoders = [OneHotEncoder(inputCols=[f"idx_{c}" for c in categorical],
                                  outputCols=[f"hot_{c}" for c in categorical])] if categorical else []
        cat_features = [f"hot_{c}" for c in categorical]
        classifier = LogisticRegression(labelCol="label", featuresCol="features", maxIter=100,
                                        regParam=0.01, elasticNetParam=0.0)
    else:
        encoders, cat_features = [], [f"idx_{c}" for c in categorical]
        classifier = GBTClassifier(labelCol="label", featuresCol="features", maxIter=max_iter,
                                   maxDepth=max_depth, maxBins=64, seed=seed, stepSize=0.1,
                                   subsamplingRate=0.8)
    features = cat_features + [f"rate_{c}" for c in encoded] + ["numbers"]
    sized = VectorSizeHint(inputCol="numbers", size=2 * len(numeric))
    assembler = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep")
    model = Pipeline(stages=indexers + encoders + [sized, assembler, classifier]).fit(train)
    scored = model.transform(score).select(
        id_col, "label", vector_to_array("probability")[1].alias(probability_col))
    if store is not None:
        scored = store(f"{probability_col}_scores", scored)
    labelled = scored.where(F.col("label").isNotNull())
    auc = None
    if labelled.select("label").distinct().count() == 2:
        auc = BinaryClassificationEvaluator(rawPredictionCol=probability_col, labelCol="label",
                                            metricName="areaUnderROC").evaluate(labelled)
    return RiskScores(scored.select(id_col, probability_col), auc, train.count(), scored.count())


def encounter_facts(encounters: DataFrame, diagnoses: DataFrame, procedures: DataFrame,
                    patients: DataFrame) -> DataFrame:
    """Per encounter row: visit, diagnosis, procedure and patient facts."""
    dx = (diagnoses.where(F.col("encounter_id").isNotNull()).groupBy("encounter_id").agg(
        F.count(F.lit(1)).alias("diagnosis_count"),
        F.count_if(F.col("is_chronic")).alias("chronic_count"),
        F.count_if(F.col("is_primary_diagnosis")).alias("primary_count"),
        F.min(F.when(F.col("is_primary_diagnosis"), F.col("diagnosis_code"))).alias("primary_code")))
    px = (procedures.where(F.col("encounter_id").isNotNull()).groupBy("encounter_id").agg(
        F.count(F.lit(1)).alias("procedure_count"),
        F.sum("procedure_cost").cast("double").alias("procedure_cost"),
        F.max("procedure_cost").cast("double").alias("max_procedure_cost")))
    # One row per patient id, so the join cannot multiply encounters.
    pt = (patients.where(F.col("patient_id").isNotNull()).groupBy("patient_id").agg(
        F.max("age").alias("age"), F.max("gender").alias("gender"),
        F.max("insurance_type").alias("insurance_type")))
    e = encounters.select(
        "encounter_id", "patient_id", "provider_id", "visit_date", "discharge_date",
        _norm("visit_type").alias("visit_type"),
        F.upper(F.regexp_replace("department", r"^\s+|\s+$", "")).alias("department"),
        _norm("admission_type").alias("admission_type"), "length_of_stay_days",
        "encounter_status", "is_readmitted",
        F.datediff("discharge_date", "visit_date").alias("stay_days"),
        F.length("reason_for_visit").alias("reason_length"), "_loaded_at", "_source_file")
    # Stored once, as the history reads them several times.
    spark = encounters.sparkSession
    e = ScratchTables(spark, ensure_checkpoint_dir(spark), "visits")("encounters", e)
    # Each encounter's place in its patient's visit history, without gathering
    # a patient's visits in one task.
    known = F.col("patient_id").isNotNull() & F.col("visit_date").isNotNull()
    history = with_previous(e.where(known), "patient_id",
                            ["visit_date", "encounter_id", "_loaded_at", "_source_file"],
                            carry=["visit_date"], position=True)
    history = history.select("*", (F.col("position") - 1).alias("prior_visits"),
                             F.datediff("visit_date", "prev_visit_date").alias("days_since_last_visit"))
    e = history.unionByName(e.where(~known), allowMissingColumns=True).select(
        "encounter_id", "patient_id", "provider_id", "visit_date", "discharge_date", "visit_type", "department",
        "admission_type", "length_of_stay_days", "encounter_status", "is_readmitted", "stay_days",
        "prior_visits", "days_since_last_visit", "reason_length")
    return (e.join(dx, "encounter_id", "left").join(px, "encounter_id", "left")
            .join(pt, "patient_id", "left"))


def denial_risk_model(claims: DataFrame, encounters: DataFrame, diagnoses: DataFrame,
                      procedures: DataFrame, patients: DataFrame,
                      cutoff: str = DEFAULT_CUTOFF, store=None,
                      learner: str = "logistic") -> RiskScores:
    """Probability that a bill is denied, from facts known at billing.

    Labelled bills are those with status PAID or DENIED; the claim status,
    payment, denial reason and denial records are never used as features.
    """
    facts = encounter_facts(encounters, diagnoses, procedures, patients)
    # Raw ids that differ only in outer spaces share a trimmed id: keep the latest visit.
    order = ["visit_date", *(c for c in facts.columns if c not in ("visit_date", "encounter_id"))]
    facts = first_per_group(facts, "encounter_id", [F.col(c).desc_nulls_last() for c in order])
    status = F.col("claim_status")
    bills = claims.select(
        "billing_id", "encounter_id", "claim_billing_date", "billed_amount",
        F.upper(F.regexp_replace("payer_name", r"^\s+|\s+$", "")).alias("payer_name"),
        F.when(status == "DENIED", 1).when(status == "PAID", 0).alias("denied"),
        F.log1p(F.greatest(F.col("billed_amount").cast("double"), F.lit(0.0))).alias("log_billed"),
        F.dayofweek("claim_billing_date").alias("billing_dow"),
        F.dayofmonth("claim_billing_date").alias("billing_dom"))
    lag = F.datediff("claim_billing_date", "visit_date")
    frame = bills.join(facts.drop("is_readmitted"), "encounter_id", "left").select(
        "*", lag.alias("days_visit_to_billing"),
        # Billing more than 30 days after the visit misses common timely-filing windows.
        (lag > 30).cast("int").alias("late_billing"),
        # A bill whose encounter carries no diagnosis cannot justify its charges.
        (F.coalesce("diagnosis_count", F.lit(0)) == 0).cast("int").alias("no_diagnosis"))
    return fit_and_score(
        frame, "billing_id", "denied", "claim_billing_date", cutoff,
        categorical=["visit_type", "admission_type", "gender", "insurance_type"],
        encoded=["payer_name", "department", "provider_id", "primary_code"],
        numeric=["log_billed", "days_visit_to_billing", "late_billing", "no_diagnosis",
                 "length_of_stay_days", "diagnosis_count", "chronic_count",
                 "procedure_count", "procedure_cost", "age", "prior_visits"],
        probability_col="denial_probability", store=store, learner=learner)


def readmission_risk_model(encounters: DataFrame, diagnoses: DataFrame, procedures: DataFrame,
                           patients: DataFrame, cutoff: str = DEFAULT_CUTOFF,
                           store=None, learner: str = "logistic") -> RiskScores:
    """Probability that an encounter ends in readmission, from visit, diagnosis,
    procedure and patient facts (never the readmission flag itself)."""
    facts = encounter_facts(encounters, diagnoses, procedures, patients).withColumn(
        "readmitted", F.col("is_readmitted").cast("int"))
    return fit_and_score(
        facts, "encounter_id", "readmitted", "visit_date", cutoff,
        categorical=["visit_type", "admission_type", "gender", "insurance_type",
                     "encounter_status"],
        encoded=["department", "provider_id", "primary_code"],
        numeric=["length_of_stay_days", "stay_days", "diagnosis_count", "chronic_count",
                 "primary_count", "procedure_count", "procedure_cost", "max_procedure_cost",
                 "age", "prior_visits", "days_since_last_visit", "reason_length"],
        probability_col="readmission_probability", store=store, learner=learner)


def appeal_success_model(denials: DataFrame, claims: DataFrame,
                         cutoff: str = DEFAULT_CUTOFF, store=None,
                         learner: str = "logistic") -> RiskScores:
    """Probability that a filed appeal is approved, to rank pending appeal work.

    Trained on filed appeals resolved as APPROVED or DENIED with a denial date
    before the cut-off; every filed appeal dated on or after it is scored,
    pending ones included.
    """
    # One payer and bill amount per claim id, so the join keeps one row per denial.
    per_claim = (claims.where(F.col("claim_id").isNotNull()).groupBy("claim_id").agg(
        F.min("payer_name").alias("payer_name"),
        F.sum("billed_amount").cast("double").alias("claim_billed"),
        F.count(F.lit(1)).alias("claim_bills")))
    status = F.col("appeal_status")
    appeals = denials.where(F.col("is_appeal_filed")).select(
        "denial_id", "claim_id", "denial_reason_code", "denial_date",
        F.col("denied_amount").cast("double").alias("denied_amount"),
        F.when(status == "APPROVED", 1).when(status == "DENIED", 0).alias("approved"),
        F.dayofweek("denial_date").alias("denial_dow"))
    frame = appeals.join(per_claim, "claim_id", "left").withColumn(
        "denied_share", F.try_divide(F.col("denied_amount"), F.col("claim_billed")))
    return fit_and_score(
        frame, "denial_id", "approved", "denial_date", cutoff,
        categorical=[], encoded=["denial_reason_code", "payer_name"],
        numeric=["denied_amount", "claim_billed", "claim_bills", "denied_share", "denial_dow"],
        probability_col="approval_probability", max_iter=20, max_depth=3, store=store,
        learner=learner)
