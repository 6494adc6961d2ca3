"""Provider and payer scorecards built on the wide claim table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revcycle.functions.ratios import RATE_SUM, rounded_mean, rounded_ratio


def provider_performance(providers: DataFrame, encounters: DataFrame,
                         financials: DataFrame) -> DataFrame:
    """Volume, readmissions, money and denials per attending provider.

    Encounters and claims are aggregated separately before joining the
    provider, so claims never inflate encounter counts.  Claims belong to the
    encounter's attending provider; claims whose encounter is unknown drop out.
    """
    encounter_side = encounters.groupBy("provider_id").agg(
        F.count(F.lit(1)).alias("encounter_count"),
        F.count_if(F.col("is_readmitted")).alias("readmission_count"))
    attending = encounters.select("encounter_id", "provider_id")
    claim_side = (financials.select("encounter_id", "claim_id", "billed_amount", "paid_amount",
                                    "outstanding_amount", "is_denied")
                  .join(attending, "encounter_id", "inner")
                  .groupBy("provider_id").agg(
                      F.count_distinct("claim_id").alias("claim_count"),
                      F.sum("billed_amount").alias("total_billed"),
                      F.sum("paid_amount").alias("total_paid"),
                      F.sum("outstanding_amount").alias("total_outstanding"),
                      F.count_if(F.col("is_denied")).alias("denied_claim_count")))
    # Both rollups hold one row per provider id, a set bounded by the provider
    # table rather than by the claims; adaptive execution broadcasts them.
    joined = (providers.join(encounter_side, "provider_id", "left")
              .join(claim_side, "provider_id", "left"))
    zero = F.lit(0)
    encounter_count = F.coalesce("encounter_count", zero).cast("bigint")
    readmission_count = F.coalesce("readmission_count", zero).cast("bigint")
    claim_count = F.coalesce("claim_count", zero).cast("bigint")
    denied = F.coalesce("denied_claim_count", zero).cast("bigint")
    return joined.select(
        "provider_id", "provider_name", "department", "specialty", "is_inhouse", "location_state",
        "years_experience",
        encounter_count.alias("encounter_count"),
        readmission_count.alias("readmission_count"),
        rounded_ratio(readmission_count, encounter_count).alias("readmission_rate"),
        claim_count.alias("claim_count"),
        F.coalesce("total_billed", zero).cast("decimal(28,2)").alias("total_billed"),
        F.coalesce("total_paid", zero).cast("decimal(28,2)").alias("total_paid"),
        F.coalesce("total_outstanding", zero).cast("decimal(29,2)").alias("total_outstanding"),
        denied.alias("denied_claim_count"),
        rounded_ratio(denied, claim_count).alias("denial_rate"))


def payer_performance(financials: DataFrame) -> DataFrame:
    """Volume, money, payment rate, denials and billing lag per payer (NULL payer included).

    The mean payment rate averages the rounded per-bill rates; it is not total
    paid over total billed.
    """
    agg = financials.groupBy("payer_name").agg(
        F.count_distinct("claim_id").alias("claim_count"),
        F.sum("billed_amount").alias("total_billed"),
        F.sum("paid_amount").alias("total_paid"),
        F.sum("outstanding_amount").alias("total_outstanding"),
        rounded_mean("payment_rate", 4, value_type=RATE_SUM).alias("avg_payment_rate"),
        F.count_if(F.col("is_denied")).alias("denied_claim_count"),
        rounded_mean("days_visit_to_billing", 2).alias("avg_days_visit_to_billing"))
    return agg.select(
        "payer_name", "claim_count", "total_billed", "total_paid", "total_outstanding",
        "avg_payment_rate", "denied_claim_count",
        rounded_ratio("denied_claim_count", "claim_count").alias("denial_rate"),
        "avg_days_visit_to_billing")
