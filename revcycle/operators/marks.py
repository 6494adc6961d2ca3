"""Telling rows whose key is among other keys from the rest, without shuffling the rows.

The keys are marked in a bitmap of bounded size that every task receives.  A
marked row may still be a stranger to the keys, but an unmarked one never
belongs to them.  So the marked rows go through the exact step, a ranking or a
join, and the unmarked ones are spared its shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Places in the bitmap, sent as at most 2^20 rows of 64 places.  With more keys than
# places, most rows are marked and little is spared.
BITS = 26


def _place(key: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(key), 64 - BITS)


def split_by_keys(rows: DataFrame, key: Column, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``key`` may be among ``keys`` (one column of the same type), and those whose key is not.

    A NULL key counts as a value of its own.
    """
    marks = (keys.select(_place(F.col(keys.columns[0])).alias("__place"))
             .groupBy(F.shiftright("__place", 6).alias("__row"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(__place & 63 AS int))")).alias("__marks")))
    placed = rows.withColumn("__place", _place(key))
    joined = placed.join(F.broadcast(marks), F.shiftright("__place", 6) == F.col("__row"), "left")
    marked = F.coalesce(F.getbit("__marks", F.col("__place") % 64), F.lit(0)) == 1
    return joined.where(marked).select(rows.columns), joined.where(~marked).select(rows.columns)
