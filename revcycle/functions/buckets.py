"""Label expressions: payment bucket, receivables ageing bucket and age band."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels of the payment bucket, in order of precedence.
PAYMENT_BUCKETS = ("unpaid", "fully_paid", "partially_paid")
# Labels of the ageing bucket, by days outstanding.
AGEING_BUCKETS = ("0-30", "31-60", "61-90", "90+")
# Patient age bands.
AGE_BANDS = ("0-17", "18-34", "35-49", "50-64", "65+", "unknown")


def payment_bucket(billed: Column, paid: Column) -> Column:
    """First that holds: no payment -> unpaid; paid >= billed -> fully_paid; else partially_paid."""
    return (F.when(paid.isNull() | (paid == 0), F.lit("unpaid"))
            .when(paid >= billed, F.lit("fully_paid"))
            .otherwise(F.lit("partially_paid")))


def ageing_bucket(days: Column) -> Column:
    """0-30, 31-60, 61-90, else 90+ (an unknown age counts as 90+)."""
    return (F.when(days <= 30, F.lit("0-30"))
            .when(days <= 60, F.lit("31-60"))
            .when(days <= 90, F.lit("61-90"))
            .otherwise(F.lit("90+")))


def age_band(age: Column) -> Column:
    return (F.when(age.isNull(), F.lit("unknown"))
            .when(age < 18, F.lit("0-17"))
            .when(age <= 34, F.lit("18-34"))
            .when(age <= 49, F.lit("35-49"))
            .when(age <= 64, F.lit("50-64"))
            .otherwise(F.lit("65+")))
