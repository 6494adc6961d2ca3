"""Join helpers.

``left_join_skip_null_keys`` gives plain SQL left-join semantics (a NULL key
matches nothing) but routes the NULL-key rows around the shuffle: they cannot
match, so they are appended with NULL right-side columns instead of being
hashed into a single reduce partition.  A NULL key holding a large share of
the rows would otherwise land in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revcycle.operators.marks import split_by_keys


def null_columns_like(df: DataFrame, columns) -> list:
    """Typed NULL literals for ``columns`` of ``df``."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    return [F.lit(None).cast(types[c]).alias(c) for c in columns]


def left_join_skip_null_keys(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """``left.join(right, key, 'left')`` with NULL-key left rows kept out of the shuffle.

    Output columns: the key, the other left columns, then the right columns
    (the same order as a join by column name).
    """
    k = F.col(key)
    joined = left.where(k.isNotNull()).join(right.where(k.isNotNull()), key, "left")
    right_cols = [c for c in right.columns if c != key]
    unmatched = left.where(k.isNull()).select(
        key, *[c for c in left.columns if c != key], *null_columns_like(right, right_cols))
    return joined.unionByName(unmatched)


def left_join_few_matches(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """The rows of ``left_join_skip_null_keys``, for a ``left`` that mostly matches nothing.

    Only left rows that may have a match are shuffled; ``left`` is read twice.
    """
    right = right.where(F.col(key).isNotNull())
    likely, others = split_by_keys(left, F.col(key), right.select(key))
    return likely.join(right, key, "left").unionByName(
        others.select("*", *null_columns_like(right, [c for c in right.columns if c != key])))
