"""Keeping one row per group: newest version of a key, or the first by an order.

Both use a ranking window filtered to rank 1.  Spark plans this as a partial
``WindowGroupLimit`` before the shuffle and a final one after it, so each map
task forwards at most one row per key.  A key that holds a large share of the
rows (for example the NULL key) therefore never piles up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revcycle.functions.parse import null_tokens
from revcycle.operators.marks import split_by_keys


def first_per_group(df: DataFrame, keys, order: list[Column]) -> DataFrame:
    """Keep, for each value of ``keys``, the first row by ``order``."""
    keys = [keys] if isinstance(keys, (str, Column)) else list(keys)
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("__rank", F.row_number().over(w))
              .where(F.col("__rank") == 1)
              .drop("__rank"))


def latest_order(raw_columns, loaded_at: str = "_loaded_at",
                 source_file: str = "_source_file") -> list[Column]:
    """Newest load first; ties by file name, then raw values in file order, descending, NULLs last.

    The columns are compared as they are: replace null tokens before (``without_null_tokens``).
    """
    return [F.col(c).desc_nulls_last() for c in (loaded_at, source_file, *raw_columns)]


def without_null_tokens(df: DataFrame, raw_columns) -> DataFrame:
    """Read null tokens in the raw columns as NULL; other text stays as delivered."""
    return df.withColumns({c: null_tokens(c) for c in raw_columns})


def latest_per_key(df: DataFrame, key: str, raw_columns,
                   loaded_at: str = "_loaded_at", source_file: str = "_source_file") -> DataFrame:
    """Keep the newest version of every key (all NULL keys form one group).

    Null tokens become NULL first.  Ranking by plain columns then shuffles each
    raw column once, and queries that read the same table can share the shuffle.
    """
    return first_per_group(without_null_tokens(df, raw_columns), key,
                           latest_order(raw_columns, loaded_at, source_file))


def latest_per_rare_key(df: DataFrame, key: str, raw_columns) -> DataFrame:
    """The same rows as ``latest_per_key``, for large tables in which most keys occur once.

    Keys are counted first.  Only rows whose key may occur again are shuffled whole
    and ranked; the table is read three times, once for its keys alone.
    """
    repeated = (df.groupBy(null_tokens(key).alias("__key")).agg(F.count(F.lit(1)).alias("__n"))
                .where(F.col("__n") > 1).select("__key"))
    again, once = split_by_keys(df, null_tokens(key), repeated)
    return latest_per_key(again, key, raw_columns).unionByName(without_null_tokens(once, raw_columns))
