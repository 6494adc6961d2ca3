"""Declarative data checks that return their violations.

Checks never alter or remove rows; each returns the offending values or rows
so the caller can count, show or store them.  ``unique``, ``accepted_values``,
``relationships`` and ``accepted_range`` ignore NULL, which is the job of
``not_null``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values occurring on two or more rows, with their row counts."""
    c = F.col(column)
    return (df.where(c.isNotNull()).groupBy(c.alias("value"))
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def check_accepted_values(df: DataFrame, column: str, values) -> DataFrame:
    """Non-NULL values outside ``values``, with their row counts (exact comparison)."""
    c = F.col(column)
    return (df.where(c.isNotNull() & ~c.isin(*values)).groupBy(c.cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("occurrences")))


def check_relationships(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` equals no parent ``field``."""
    parents = parent.select(F.col(field).alias("__parent_key")).where(F.col("__parent_key").isNotNull())
    return (child.where(F.col(column).isNotNull())
            .join(parents, F.col(column) == F.col("__parent_key"), "left_anti"))


def check_accepted_range(df: DataFrame, column: str, min_value) -> DataFrame:
    """Rows below ``min_value`` (equal passes, NULL ignored)."""
    return df.where(F.col(column) < F.lit(min_value))
