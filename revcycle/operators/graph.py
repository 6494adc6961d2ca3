"""Connected components by randomised contraction.

Every round, each node joins the neighbour (or itself) that ranks first in a
random order drawn for the round, and the graph shrinks to the nodes that were
joined.  A constant share of the nodes goes each round, so the number of rounds
grows with the logarithm of the graph, whatever its shape: long chains and huge
stars take as few rounds as small groups.  Each round is an aggregation and
joins on node ids; its result is written to the checkpoint folder as Parquet, so
that Spark knows how small the later rounds are and broadcasts them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revcycle.session import ensure_checkpoint_dir
from revcycle.sources.store import ScratchTables


def connected_components(edges: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """Label the nodes of an undirected graph: (node, component).

    `edges` holds pairs of ids of one type; repeated pairs, self-links and
    pairs with a NULL do no harm.  A component is named by its smallest node.
    """
    spark = edges.sparkSession
    store = ScratchTables(spark, ensure_checkpoint_dir(spark), "components")
    one_way = edges.select(F.col(left).alias("u"), F.col(right).alias("v")).where("u is not null and v is not null")
    links = store("links", one_way.unionAll(one_way.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct())
    steps: list[DataFrame] = []
    while not links.where("u <> v").isEmpty():
        n = len(steps)
        rank = F.struct(F.xxhash64(F.lit(n), "v"), "v")
        own = F.struct(F.xxhash64(F.lit(n), "u"), "u")
        step = store(f"heads-{n}", links.groupBy("u").agg(F.min(rank).alias("rank"))
                     .select("u", F.when(own < F.col("rank"), F.col("u")).otherwise(F.col("rank.v")).alias("head")))
        steps.append(step)
        links = store(f"links-{n}", links.where("u <> v")
                      .join(step, "u").select(F.col("head").alias("from"), "v")
                      .join(step.withColumnRenamed("u", "v"), "v")
                      .select(F.col("from").alias("u"), F.col("head").alias("v")).where("u <> v").distinct())
    if not steps:
        return links.select(F.col("u").alias("node"), F.col("u").alias("component")).distinct()
    # Back from the last round, whose heads are final, to the first, which has every node.
    labels = steps.pop()
    while steps:
        later = labels.select(F.col("u").alias("head"), F.col("head").alias("last"))
        labels = steps.pop().join(later, "head", "left").select("u", F.coalesce("last", "head").alias("head"))
    labels = store("labels", labels)
    names = labels.groupBy("head").agg(F.min("u").alias("component"))
    return labels.join(names, "head").select(F.col("u").alias("node"), "component")


def token_components(links: DataFrame, node: str = "node", token: str = "token") -> DataFrame:
    """Label each node with the smallest node id reachable through shared tokens.

    ``links`` holds (node, token) pairs; nodes without tokens are not in it and
    should be added by the caller as their own component.  Returns
    (node, component) for every node of ``links``.
    """
    pairs = links.select(F.col(node).alias("node"), F.col(token).alias("token")).distinct()
    first = pairs.groupBy("token").agg(F.min("node").alias("first"))
    found = connected_components(pairs.join(first, "token"), "node", "first")
    return found.withColumnRenamed("node", node)
