"""Exact-size, reproducible random samples per group, safe for very large groups.

Every row gets a pseudo-random 64-bit key from a hash of the seed and its
values, so the draw depends only on the data and the seed, never on how the
rows are partitioned.  A group of b rows keeps its ceil(rate * b) rows with the
smallest keys.  Instead of sorting each group, keys are bucketed by their top
16 bits: per (group, bucket) counts (a small table) show which buckets lie
wholly inside the sample and which single bucket straddles its edge; only the
rows of that boundary bucket are ranked.  A group holding a third of all rows
is therefore never sorted in one task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BITS = 16


def sample_per_group(df: DataFrame, group: str, rate: float, seed: int) -> DataFrame:
    """Exactly ceil(rate * b) rows of each group of b rows (NULL group included)."""
    cols = df.columns
    keyed = df.select("*", F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]).alias("__u"))
    # Unsigned order of the 64-bit key: flip the sign bit, then compare as signed.
    keyed = keyed.withColumn("__u", F.col("__u").bitwiseXOR(F.lit(-(2 ** 63))))
    keyed = keyed.withColumn("__b", F.shiftright(F.col("__u"), 64 - BUCKET_BITS))
    counts = keyed.groupBy(group, "__b").agg(F.count(F.lit(1)).alias("__n"))
    w = Window.partitionBy(group)
    before = F.coalesce(F.sum("__n").over(w.orderBy("__b").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    plan = (counts.select(group, "__b", "__n", before.alias("__before"),
                          F.ceil(F.sum("__n").over(w) * F.lit(Decimal(str(rate)))).alias("__k"))
            .where(F.col("__before") < F.col("__k"))
            .select(F.col(group).alias("__g"), "__b",
                    (F.col("__before") + F.col("__n") <= F.col("__k")).alias("__whole"),
                    (F.col("__k") - F.col("__before")).alias("__need")))
    joined = keyed.join(plan, F.col(group).eqNullSafe(F.col("__g")) & (keyed["__b"] == plan["__b"]))
    whole = joined.where("__whole")
    edge = joined.where(~F.col("__whole"))
    rank = F.row_number().over(Window.partitionBy("__g", plan["__b"])
                               .orderBy("__u", *[F.col(c).asc_nulls_last() for c in cols]))
    edge = edge.withColumn("__r", rank).where(F.col("__r") <= F.col("__need"))
    return whole.select(*cols).unionByName(edge.select(*cols))
