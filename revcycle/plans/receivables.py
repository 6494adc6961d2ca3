"""Where the open balance comes from, where it is stuck, and what drives denials."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revcycle import schemas
from revcycle.functions.buckets import ageing_bucket
from revcycle.functions.ratios import rounded_ratio
from revcycle.operators.dedup import first_per_group, latest_order, without_null_tokens
from revcycle.operators.joins import left_join_skip_null_keys
from revcycle.plans.claims import outstanding
from revcycle.plans.staging import clean_columns


def bill_versions(raw_claims: DataFrame) -> DataFrame:
    """Every version of a bill that was current after some load, with the version before it.

    A raw billing_id keeps one version per load time, so the windows over an id see
    at most one row per load.
    """
    spec = schemas.CLAIMS
    winners = first_per_group(without_null_tokens(raw_claims, spec.raw_columns), [spec.key, "_loaded_at"],
                              latest_order(spec.raw_columns))
    typed = winners.select(F.col(spec.key).alias("raw_id"), *clean_columns(spec)).select(
        "raw_id", F.col("_loaded_at").alias("loaded_at"),
        F.struct("payer_name", outstanding(F.col("billed_amount"), F.col("paid_amount")).alias("open")).alias("now"))
    return typed.withColumn("before", F.lag("now").over(Window.partitionBy("raw_id").orderBy("loaded_at")))


def receivables_roll_forward(raw_claims: DataFrame) -> DataFrame:
    """How each load changed the open balance per payer: opening, new bills, restatements, closing.

    Each version of a bill adds its balance to its payer when it is loaded, and takes
    back that of the version it replaces.  Running sums of these changes are the
    balances, so that no past state is built again.  Loads that bring a payer no change
    repeat its balance.
    """
    versions = bill_versions(raw_claims)
    first = F.col("before").isNull()
    added = versions.select("loaded_at", "now.payer_name", "now.open", F.lit(1).alias("bills"),
                            first.cast("int").alias("new"), F.when(first, F.col("now.open")).alias("new_open"))
    replaced = versions.where(~first).select("loaded_at", "before.payer_name", (-F.col("before.open")).alias("open"),
                                             F.lit(-1).alias("bills"), F.lit(0).alias("new"))
    changes = (added.unionByName(replaced, allowMissingColumns=True).groupBy("loaded_at", "payer_name")
               .agg(F.sum("open").alias("change"), F.sum("bills").alias("bills"), F.sum("new").alias("new_bills"),
                    F.sum("new_open").alias("new_open")))

    # The load times are one row, so that it is safe to give them to every change.
    loads = F.broadcast(raw_claims.agg(F.sort_array(F.collect_set("_loaded_at")).alias("loads")))
    by_load = Window.partitionBy("payer_name").orderBy("loaded_at")
    balances = (changes.withColumn("closing", F.sum("change").over(by_load))
                .withColumn("open_bills", F.sum("bills").over(by_load))
                .crossJoin(loads).withColumn("place", F.array_position("loads", F.col("loaded_at")))
                .withColumn("next", F.coalesce(F.lead("place").over(by_load), F.size("loads") + 1)))
    filled = balances.select(
        "*", F.posexplode(F.slice("loads", F.col("place").cast("int"), (F.col("next") - F.col("place")).cast("int")))
        .alias("later", "at")).where("later = 0 or open_bills > 0")

    def money(value):
        return F.coalesce(value, F.lit(0)).cast("decimal(29,2)")
    own = F.col("later") == 0
    change, new_open = F.when(own, F.col("change")), F.when(own, F.col("new_open"))
    return filled.select(
        F.col("at").alias("loaded_at"), "payer_name", money(F.col("closing") - money(change)).alias("opening"),
        F.when(own, F.col("new_bills")).otherwise(0).cast("bigint").alias("new_bills"),
        money(new_open).alias("new_outstanding"), money(money(change) - money(new_open)).alias("restated"),
        money(F.col("closing")).alias("closing"))


def revenue_bottlenecks(payment_summary: DataFrame, denials: DataFrame, encounters: DataFrame) -> DataFrame:
    """Bills and open balance per payer, department and the stage where each bill is held up.

    Denials are summed up per claim and departments per encounter before they are
    joined, so that every bill counts once.
    """
    denied = (denials.where(F.col("claim_id").isNotNull()).groupBy("claim_id").agg(
        F.coalesce(F.bool_or(F.col("final_outcome") == "WRITTEN OFF"), F.lit(False)).alias("written_off"),
        F.coalesce(F.bool_or(F.col("appeal_status") == "PENDING"), F.lit(False)).alias("in_appeal")))
    departments = (encounters.where(F.col("encounter_id").isNotNull()).groupBy("encounter_id")
                   .agg(F.min("department").alias("department")))
    bills = left_join_skip_null_keys(
        payment_summary.select("claim_id", "encounter_id", "payer_name", "claim_status", "outstanding_amount"),
        denied, "claim_id")
    stage = (F.when(F.col("outstanding_amount") <= 0, "settled").when(F.col("written_off"), "written_off")
             .when(F.col("in_appeal"), "in_appeal")
             .when(F.col("written_off").isNotNull() | (F.col("claim_status") == "DENIED"), "denied")
             .otherwise("awaiting_payment"))
    return (left_join_skip_null_keys(bills, departments, "encounter_id").withColumn("stage", stage)
            .groupBy("payer_name", "department", "stage")
            .agg(F.count(F.lit(1)).alias("bills"), F.sum("outstanding_amount").cast("decimal(29,2)").alias("outstanding")))


def denial_root_causes(claims: DataFrame, encounters: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Denial rates of decided bills by the values of seven factors, against the overall rate.

    Each bill is unfolded once into its distinct values of every factor, and counts
    under NULL where it has none.
    """
    visits = (encounters.where(F.col("encounter_id").isNotNull()).groupBy("encounter_id").agg(
        *[F.collect_set(c).alias(c) for c in ("department", "visit_type", "admission_type", "provider_id", "visit_date")]))
    codes = (diagnoses.where(F.col("encounter_id").isNotNull()).groupBy("encounter_id")
             .agg(F.collect_set("diagnosis_code").alias("diagnosis_code")))
    bills = claims.where(F.col("claim_status").isin("PAID", "DENIED")).select(
        "encounter_id", F.array("payer_name").alias("payer_name"), "claim_billing_date",
        (F.col("claim_status") == "DENIED").alias("denied"))
    joined = left_join_skip_null_keys(left_join_skip_null_keys(bills, visits, "encounter_id"), codes, "encounter_id")
    delays = F.transform("visit_date", lambda day: F.datediff("claim_billing_date", day))
    joined = joined.withColumn("billing_delay", F.array_distinct(F.transform(
        F.filter(delays, lambda days: days.isNotNull()), ageing_bucket)))
    factors = ("payer_name", "department", "visit_type", "admission_type", "provider_id", "diagnosis_code", "billing_delay")
    counts = (joined.select("denied", F.inline(F.array(*[F.struct(F.lit(f).alias("factor"), F.col(f).alias("values"))
                                                         for f in factors])))
              .select("denied", "factor", F.explode_outer("values").alias("value"))
              .groupBy("factor", "value").agg(F.count(F.lit(1)).alias("bills"), F.count_if("denied").alias("denied_bills")))
    # One row, so broadcasting it is always safe.
    overall = F.broadcast(bills.agg(F.count(F.lit(1)).alias("all_bills"), F.count_if("denied").alias("all_denied")))
    # Counts multiply to more digits than a plain quotient keeps, so the lift is a ratio of products.
    up, down = (F.col(a).cast("decimal(19,0)") * F.col(b).cast("decimal(19,0)")
                for a, b in (("denied_bills", "all_bills"), ("bills", "all_denied")))
    return counts.crossJoin(overall).select(
        "factor", "value", "bills", "denied_bills", rounded_ratio("denied_bills", "bills").alias("denial_rate"),
        rounded_ratio(up, down).alias("lift"))
