"""Skew-safe operators agree with their plain forms on data with one very hot group."""

import math
from collections import Counter
from pyspark.sql import functions as F

from revcycle.operators.dedup import latest_per_key, latest_per_rare_key
from revcycle.operators.graph import connected_components, token_components
from revcycle.operators.joins import left_join_few_matches, left_join_skip_null_keys
from revcycle.operators.marks import split_by_keys
from revcycle.operators.sampling import sample_per_group


def _hot_rows(spark, n=4000):
    """Rows where group 'HOT' holds 70% of the data, plus NULL and small groups."""
    g = (F.when(F.col("id") % 10 < 7, F.lit("HOT"))
         .when(F.col("id") % 10 == 7, F.lit(None).cast("string"))
         .otherwise(F.concat(F.lit("G"), (F.col("id") % 13).cast("string"))))
    return spark.range(n).select(
        g.alias("grp"), (F.col("id") * 7919 % 1000).alias("t"), F.col("id").cast("string").alias("v"))


def test_components_follow_long_chains_and_stars(spark):
    chain = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    star = spark.range(1001, 1400).select(F.lit(1000).alias("a"), F.col("id").alias("b"))
    odd = spark.createDataFrame([(5000, 5000), (None, 7), (6000, None)], "a long, b long")
    found = connected_components(chain.unionAll(star).unionAll(odd).unionAll(chain)).collect()
    assert Counter(r["component"] for r in found) == {0: 301, 1000: 400, 5000: 1}
    shared = spark.createDataFrame([("x", "t1"), ("y", "t1"), ("y", "t2"), ("z", "t2"), ("w", "t3")], "node string, token string")
    assert {tuple(r) for r in token_components(shared).collect()} == {("x", "x"), ("y", "x"), ("z", "x"), ("w", "w")}


def test_left_join_skip_null_keys_equals_left_join(spark):
    left = _hot_rows(spark).withColumnRenamed("grp", "k")
    right = spark.createDataFrame([("HOT", 1), ("G1", 2), ("G1", 3), (None, 4)], "k string, r int")
    got = left_join_skip_null_keys(left, right, "k")
    expected = left.join(right, "k", "left")
    assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in expected.collect())


def test_sample_per_group_exact_sizes_with_hot_group(spark):
    df = _hot_rows(spark, 20000)
    sample = sample_per_group(df, "grp", 0.013, seed=5)
    sizes = Counter(r["grp"] for r in sample.collect())
    totals = Counter(r["grp"] for r in df.collect())
    assert {g: sizes[g] for g in totals} == {g: math.ceil(0.013 * n) for g, n in totals.items()}
    assert sample.distinct().count() == sample.count()


def test_rows_of_other_keys_are_told_without_a_shuffle(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") != 7, F.concat(F.lit("K"), "id")).alias("k"), "id")
    keys = rows.where("id % 100 = 7").select("k")
    likely, others = split_by_keys(rows, F.col("k"), keys)
    found = {r["id"] for r in likely.collect()}
    assert {r["id"] for r in rows.where("id % 100 = 7").collect()} <= found and len(found) < 300
    assert found.isdisjoint(r["id"] for r in others.collect()) and others.count() == 20_000 - len(found)


def test_latest_versions_rank_repeated_keys_only(spark):
    rows = spark.range(3000).select(
        F.when(F.col("id") % 50 > 1, F.concat(F.lit("K"), F.col("id") - F.when(F.col("id") % 10 == 3, 1).otherwise(0)))
        .when(F.col("id") % 50 == 1, "NULL").alias("key"),
        (F.col("id") % 7).cast("string").alias("v"), F.lit("f.csv").alias("_source_file"),
        F.timestamp_seconds(F.col("id") % 11).alias("_loaded_at"))
    expected, got = latest_per_key(rows, "key", ["key", "v"]), latest_per_rare_key(rows, "key", ["key", "v"])
    assert got.columns == expected.columns
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, expected.collect()))


def test_left_join_with_few_matches_equals_left_join(spark):
    left = _hot_rows(spark)
    right = spark.sql("SELECT * FROM VALUES ('G1', 1), ('G1', 2), (NULL, 3), ('other', 4) AS t(grp, w)")
    got, expected = (join(left, right, "grp") for join in (left_join_few_matches, left_join_skip_null_keys))
    assert Counter(map(tuple, got.select(expected.columns).collect())) == Counter(map(tuple, expected.collect()))
