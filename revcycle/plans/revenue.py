"""Revenue, denial and appeal reports over the staging tables and claim models."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revcycle.functions.ratios import MONEY, money_sum, rounded_mean, rounded_ratio
from revcycle.operators.joins import left_join_skip_null_keys

APPROVED, DENIED, PENDING, PAID = "APPROVED", "DENIED", "PENDING", "PAID"


def _rows():
    return F.count(F.lit(1))


def denial_reason_rollup(denials: DataFrame) -> DataFrame:
    """Denials, denied money and appeal success per denial reason code (NULL code included)."""
    agg = denials.groupBy("denial_reason_code").agg(
        _rows().alias("denials"),
        F.count_distinct("claim_id").alias("claims"),
        money_sum("denied_amount").cast("decimal(28,2)").alias("denied_total"),
        F.count_if(F.col("is_appeal_filed")).alias("appeals_filed"),
        F.count_if(F.col("appeal_status") == APPROVED).alias("appeals_approved"))
    return agg.select("*", rounded_ratio("appeals_approved", "appeals_filed").alias("approval_rate"))


def denial_payers(denials: DataFrame, claims: DataFrame) -> DataFrame:
    """Each denial once per distinct non-NULL payer billed under its claim_id.

    A denial with no such bill (or only NULL payers) appears once with a NULL
    payer.  The distinct (claim, payer) pairs are computed before the join, so
    a claim billed many times does not multiply its denials.
    """
    payers = (claims.where(F.col("claim_id").isNotNull() & F.col("payer_name").isNotNull())
              .select("claim_id", "payer_name").distinct())
    return left_join_skip_null_keys(denials, payers, "claim_id")


def appeal_outcomes_by_payer(denials: DataFrame, claims: DataFrame) -> DataFrame:
    """Appeal funnel per payer: denials, appeals filed, won, lost and pending."""
    agg = denial_payers(denials, claims).groupBy("payer_name").agg(
        _rows().alias("denials"),
        F.count_if(F.col("is_appeal_filed")).alias("appealed"),
        F.count_if(F.col("appeal_status") == APPROVED).alias("approved"),
        F.count_if(F.col("appeal_status") == DENIED).alias("lost"),
        F.count_if(F.col("appeal_status") == PENDING).alias("pending"))
    return agg.select("*", rounded_ratio(F.col("approved"), F.col("approved") + F.col("lost"))
                      .alias("win_rate"))


def appeal_turnaround(denials: DataFrame) -> DataFrame:
    """Signed days from denial to appeal resolution per denial reason code."""
    resolved = denials.where(F.col("denial_date").isNotNull()
                             & F.col("appeal_resolution_date").isNotNull())
    days = F.datediff("appeal_resolution_date", "denial_date")
    return (resolved.select("denial_reason_code", days.alias("days"))
            .groupBy("denial_reason_code").agg(
                _rows().alias("resolved"),
                rounded_mean("days", 2).alias("avg_days"),
                F.min("days").alias("min_days"),
                F.max("days").alias("max_days")))


def written_off_revenue(denials: DataFrame, claims: DataFrame) -> DataFrame:
    """Written-off denials and their denied money per payer and reason."""
    written_off = denials.where(F.col("final_outcome") == "WRITTEN OFF")
    return denial_payers(written_off, claims).groupBy("payer_name", "denial_reason_code").agg(
        _rows().alias("written_off_denials"),
        money_sum("denied_amount").cast("decimal(28,2)").alias("written_off_amount"))


def monthly_billing_trend(payment: DataFrame) -> DataFrame:
    """Billed, paid and outstanding money per billing month and payer."""
    return (payment.withColumn("billing_month", F.trunc("claim_billing_date", "month"))
            .groupBy("billing_month", "payer_name").agg(
                _rows().alias("bills"),
                money_sum("billed_amount").cast("decimal(28,2)").alias("billed"),
                money_sum("paid_amount").cast("decimal(28,2)").alias("paid"),
                money_sum("outstanding_amount").cast("decimal(29,2)").alias("outstanding")))


def department_revenue(encounters: DataFrame, claims: DataFrame) -> DataFrame:
    """Encounters, bills, money and denied bills per clinical department.

    Encounter rows and paired bills are stacked and aggregated once, so a
    department with no bills still appears with zeros and no join between
    rollups is needed.
    """
    e = encounters.select("encounter_id", "department")
    paired = (claims.where(F.col("encounter_id").isNotNull())
              .select("encounter_id", "billed_amount", "paid_amount", "claim_status")
              .join(e.where(F.col("encounter_id").isNotNull()), "encounter_id", "inner"))
    stacked = e.select("department", F.lit(1).alias("is_encounter"), F.lit(0).alias("is_bill"),
                       F.lit(None).cast("decimal(18,2)").alias("billed_amount"),
                       F.lit(None).cast("decimal(18,2)").alias("paid_amount"),
                       F.lit(0).alias("is_denied")) \
        .unionByName(paired.select("department", F.lit(0).alias("is_encounter"),
                                   F.lit(1).alias("is_bill"), "billed_amount", "paid_amount",
                                   (F.col("claim_status") == DENIED).cast("int").alias("is_denied")))
    return stacked.groupBy("department").agg(
        F.sum("is_encounter").cast("bigint").alias("encounters"),
        F.sum("is_bill").cast("bigint").alias("bills"),
        money_sum("billed_amount").cast("decimal(28,2)").alias("billed"),
        money_sum("paid_amount").cast("decimal(28,2)").alias("paid"),
        F.coalesce(F.sum("is_denied"), F.lit(0)).cast("bigint").alias("denied_bills"))


def ar_ageing_by_payer(ageing: DataFrame) -> DataFrame:
    """Outstanding receivables per payer by ageing bucket, plus a grand-total row."""
    amount = F.col("outstanding_amount")

    def bucket(label):
        return F.coalesce(F.sum(F.when(F.col("ageing_bucket") == label, amount)), F.lit(0)) \
            .cast("decimal(29,2)")

    agg = ageing.rollup("payer_name").agg(
        F.grouping("payer_name").alias("g"),
        bucket("0-30").alias("amount_0_30"), bucket("31-60").alias("amount_31_60"),
        bucket("61-90").alias("amount_61_90"), bucket("90+").alias("amount_90_plus"),
        _rows().alias("open_rows"))
    total = (F.col("amount_0_30") + F.col("amount_31_60") + F.col("amount_61_90")
             + F.col("amount_90_plus")).cast("decimal(29,2)")
    return agg.select("payer_name", (F.col("g") == 1).alias("is_total"), "amount_0_30",
                      "amount_31_60", "amount_61_90", "amount_90_plus",
                      total.alias("total_outstanding"), "open_rows")


def clean_claim_rate(claims: DataFrame, denials: DataFrame) -> DataFrame:
    """Share of bills paid without any denial of their claim, per payer."""
    denied = (denials.where(F.col("claim_id").isNotNull()).select("claim_id").distinct()
              .withColumn("has_denial", F.lit(True)))
    flagged = left_join_skip_null_keys(claims.select("claim_id", "payer_name", "claim_status"),
                                       denied, "claim_id")
    clean = (F.col("claim_status") == PAID) & F.col("has_denial").isNull()
    agg = flagged.groupBy("payer_name").agg(_rows().alias("bills"),
                                            F.count_if(clean).alias("clean_bills"))
    return agg.select("*", rounded_ratio("clean_bills", "bills").alias("clean_rate"))


def top_outstanding_bills(payment: DataFrame, k: int = 100) -> DataFrame:
    """The k bills with the largest outstanding balance, ranked from 1.

    ``orderBy(...).limit(k)`` runs as a per-partition top-k and a merge of k
    rows per partition; only those k rows are ranked.
    """
    rest = [c for c in payment.columns if c not in ("outstanding_amount", "billing_id")]
    order = ([F.col("outstanding_amount").desc_nulls_last(), F.col("billing_id").asc_nulls_last()]
             + [F.col(c).asc_nulls_last() for c in rest])
    top = payment.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "billing_id",
                      "claim_id", "payer_name", "claim_billing_date", "outstanding_amount")


def multi_bill_claims(claims: DataFrame) -> DataFrame:
    """Claims billed more than once, with their bills, money, dates and payers."""
    return (claims.where(F.col("claim_id").isNotNull()).groupBy("claim_id").agg(
        _rows().alias("bills"),
        money_sum("billed_amount").cast("decimal(28,2)").alias("billed_total"),
        F.min("claim_billing_date").alias("first_billing_date"),
        F.max("claim_billing_date").alias("last_billing_date"),
        F.count_distinct("payer_name").alias("payers"))
        .where(F.col("bills") >= 2))


def overpaid_bills(claims: DataFrame) -> DataFrame:
    """Bills paid above the billed amount, with the refund due."""
    billed, paid = F.col("billed_amount"), F.col("paid_amount")
    return claims.where(billed.isNotNull() & paid.isNotNull() & (paid > billed)).select(
        "billing_id", "claim_id", "payer_name", "billed_amount", "paid_amount",
        (paid - billed).cast("decimal(19,2)").alias("overpaid_amount"))


def denial_status_mismatch(claims: DataFrame, denials: DataFrame) -> DataFrame:
    """Bills marked DENIED without a denial record, or PAID with one."""
    counts = (denials.where(F.col("claim_id").isNotNull()).groupBy("claim_id")
              .agg(_rows().alias("n")))
    bills = claims.where(F.col("claim_status").isin(DENIED, PAID)) \
        .select("claim_id", "billing_id", "claim_status")
    joined = left_join_skip_null_keys(bills, counts, "claim_id")
    rows = F.coalesce("n", F.lit(0)).cast("bigint")
    mismatch = (F.when((F.col("claim_status") == DENIED) & (rows == 0), "denied_without_denial")
                .when((F.col("claim_status") == PAID) & (rows > 0), "paid_with_denial"))
    return (joined.select("billing_id", "claim_id", "claim_status", rows.alias("denial_rows"),
                          mismatch.alias("mismatch"))
            .where(F.col("mismatch").isNotNull()))


def orphan_bills(claims: DataFrame, encounters: DataFrame) -> DataFrame:
    """Bills whose encounter_id matches no encounter, with the money at stake."""
    known = encounters.where(F.col("encounter_id").isNotNull()).select("encounter_id")
    return (claims.where(F.col("encounter_id").isNotNull())
            .join(known, "encounter_id", "left_anti")
            .select("billing_id", "claim_id", "encounter_id", "payer_name", "billed_amount"))


def patient_balances(payment: DataFrame) -> DataFrame:
    """Billed, paid and outstanding money per patient (NULL patient included)."""
    return payment.groupBy("patient_id").agg(
        _rows().alias("bills"),
        money_sum("billed_amount").cast("decimal(28,2)").alias("billed"),
        money_sum("paid_amount").cast("decimal(28,2)").alias("paid"),
        money_sum("outstanding_amount").cast("decimal(29,2)").alias("outstanding"))


def payer_mix_by_department(encounters: DataFrame, claims: DataFrame) -> DataFrame:
    """Each payer's share of billed money within each encounter department."""
    paired = (claims.where(F.col("encounter_id").isNotNull())
              .select("encounter_id", "payer_name", "billed_amount")
              .join(encounters.where(F.col("encounter_id").isNotNull())
                    .select("encounter_id", "department"), "encounter_id", "inner"))
    agg = paired.groupBy("department", "payer_name").agg(
        _rows().alias("bills"), money_sum("billed_amount").cast("decimal(28,2)").alias("billed"))
    # One row per department and payer: a set bounded by the code lists, not by the bills.
    dept_total = F.sum("billed").over(Window.partitionBy("department"))
    return agg.select("department", "payer_name", "bills", "billed",
                      rounded_ratio("billed", dept_total, numerator_type=MONEY,
                                    denominator_type=MONEY).alias("share"))


def approx_patients_by_payer(claims: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct patients per payer with a HyperLogLog++ sketch (about 1% error)."""
    return claims.groupBy("payer_name").agg(
        F.approx_count_distinct("patient_id", rsd=relative_sd).cast("double").alias("approx_patients"))


def billing_lag_quantiles(claims: DataFrame, encounters: DataFrame,
                          accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of visit-to-billing days per payer.

    The rows are those of the cycle-time table (each bill with every encounter
    row of its encounter_id), carrying the payer of the bill they came from.
    ``percentile_approx`` keeps a mergeable quantile sketch per payer, so the
    work is partial per task and a payer's values are never gathered in one
    place.  The rank error is at most n/accuracy.
    """
    bills = claims.select("encounter_id", "payer_name", "claim_billing_date")
    visits = encounters.select("encounter_id", "visit_date")
    days = F.datediff("claim_billing_date", "visit_date")
    lags = (left_join_skip_null_keys(bills, visits, "encounter_id")
            .select("payer_name", days.alias("days")).where(F.col("days").isNotNull()))
    d = F.col("days")
    return lags.groupBy("payer_name").agg(
        _rows().alias("n"),
        F.percentile_approx(d, 0.5, accuracy).cast("int").alias("p50"),
        F.percentile_approx(d, 0.9, accuracy).cast("int").alias("p90"),
        F.percentile_approx(d, 0.99, accuracy).cast("int").alias("p99"))


def dim_payer(claims: DataFrame) -> DataFrame:
    """Payer dimension: one row per payer name on bills, with activity dates."""
    return claims.where(F.col("payer_name").isNotNull()).groupBy("payer_name").agg(
        _rows().alias("bills"),
        F.min("claim_billing_date").alias("first_billing_date"),
        F.max("claim_billing_date").alias("last_billing_date"))



def procedure_cost_quantiles(procedures: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of procedure cost per procedure code."""
    cost = F.col("procedure_cost")
    return (procedures.where(cost.isNotNull()).groupBy("procedure_code").agg(
        _rows().alias("n"),
        F.percentile_approx(cost, 0.5, accuracy).cast("decimal(18,2)").alias("median_cost"),
        F.percentile_approx(cost, 0.95, accuracy).cast("decimal(18,2)").alias("p95_cost")))


AUDIT_COLUMNS = ["billing_id", "claim_id", "payer_name", "claim_billing_date", "billed_amount",
                 "paid_amount", "claim_status"]


def claim_audit_sample(claims: DataFrame, rate: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible random sample of ceil(rate * b) bills from each payer's b bills."""
    from revcycle.operators.sampling import sample_per_group
    return sample_per_group(claims.select(*AUDIT_COLUMNS), "payer_name", rate, seed)


def denial_rate_by_week(claims: DataFrame) -> DataFrame:
    """Weekly denial rate per payer: denied bills among bills with a PAID or DENIED status.

    Weeks start on Monday of the billing date; bills without a billing date
    are left out.
    """
    dated = claims.where(F.col("claim_billing_date").isNotNull())
    week = F.date_trunc("week", "claim_billing_date").cast("date").alias("week_start")
    agg = dated.groupBy(week, "payer_name").agg(
        _rows().alias("bills"),
        F.count_if(F.col("claim_status").isin(PAID, DENIED)).alias("decided_bills"),
        F.count_if(F.col("claim_status") == DENIED).alias("denied_bills"))
    return agg.select("*", rounded_ratio("denied_bills", "decided_bills").alias("denial_rate"))


def denials_by_department(denials: DataFrame, claims: DataFrame, encounters: DataFrame) -> DataFrame:
    """Denials and denied money per clinical department and denial reason.

    A denial counts once for each distinct department among the encounters
    of its claim's bills; a denial with no such department counts once under
    a NULL department.  Distinct (claim, department) pairs are formed before
    the join, so a claim billed many times does not multiply its denials.
    """
    departments = (claims.where(F.col("claim_id").isNotNull() & F.col("encounter_id").isNotNull())
                   .select("claim_id", "encounter_id")
                   .join(encounters.where(F.col("encounter_id").isNotNull())
                         .select("encounter_id", "department"), "encounter_id")
                   .where(F.col("department").isNotNull())
                   .select("claim_id", "department").distinct())
    return (left_join_skip_null_keys(denials, departments, "claim_id")
            .groupBy("department", "denial_reason_code").agg(
                _rows().alias("denials"),
                money_sum("denied_amount").cast("decimal(28,2)").alias("denied_total")))
