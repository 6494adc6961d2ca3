"""Mixing sources to target weights by Poisson replication.

A source that should make up more of the mix than it has text for is repeated,
one that should make up less is thinned.  Each document draws its number of
copies from a Poisson distribution whose mean is its source's repetition rate.
The draw inverts the distribution at a uniform number hashed from the document
and a seed, so it never depends on partitions or retries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revcycle.llm.storage import stored


def _poisson_table(mean: float) -> tuple[int, list[float]]:
    """First count worth listing, and the chance of at most each count from it on."""
    spread = 9 * math.sqrt(mean) + 30
    first, last = max(0, int(mean - spread)), int(mean + spread)
    chances, total = [], 0.0
    for k in range(first, last + 1):
        total += math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) if mean > 0 else float(k == 0)
        chances.append(total)
        if total >= 1 - 2 ** -53:
            break
    return first, chances


def _with_tables(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        tables = [_poisson_table(rate) for rate in batch["rate"]]
        yield batch.assign(first=[t[0] for t in tables], chances=[t[1] for t in tables])


def repetition_rates(docs: DataFrame, source: str = "source", text: str = "text",
                     weights: Mapping[str, float] | None = None, flatten: float = 0.7,
                     epochs: float = 1.0) -> DataFrame:
    """Mean number of copies per document of each source: (source, rate).

    `weights` gives the sources' shares of the mix, in bytes of text, in any
    scale; sources that it leaves out get none.  Without it, shares follow the
    sources' sizes to the power `flatten`, which lifts small sources.  The mix
    is `epochs` times as large as the input.  Documents without a source form a
    source of their own.  Sources without any text keep `epochs` copies.
    """
    sizes = docs.groupBy(F.col(source).alias("source")).agg(
        F.sum(F.coalesce(F.octet_length(text), F.lit(0))).cast("double").alias("bytes"))
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("bytes", F.lit(flatten)))
    else:
        named = docs.sparkSession.createDataFrame(
            [(name, float(weight)) for name, weight in weights.items()], "source string, weight double")
        weighted = (sizes.join(named, sizes["source"].eqNullSafe(named["source"]), "left")
                    .select(sizes["source"], "bytes", F.coalesce("weight", F.lit(0.0)).alias("weight")))
    totals = weighted.agg(F.sum("bytes").alias("all_bytes"),
                          F.sum(F.when(F.col("bytes") > 0, F.col("weight"))).alias("all_weight"))
    share = F.try_divide(F.col("weight"), F.col("all_weight"))
    once = F.coalesce(F.try_divide(share * F.col("all_bytes"), F.col("bytes")), F.lit(1.0))
    return weighted.join(F.broadcast(totals)).select("source", (once * float(epochs)).alias("rate"))


def _uniform(seed: int, *columns: str | Column) -> Column:
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11)
    return bits.cast("double") / F.lit(float(1 << 53))


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None,
                flatten: float = 0.7, epochs: float = 1.0, seed: int = 17) -> DataFrame:
    """Repeat or thin out documents so that sources reach their target weights.

    Returns the columns of `docs` (doc_id, text and source among them) and
    `copy`, which numbers a document's copies from 0 and replaces a column of
    that name.  Rows come out in random order over the whole table.  Fully equal
    rows get equal numbers of copies; empty texts take part like others.
    """
    rates = repetition_rates(docs, weights=weights, flatten=flatten, epochs=epochs)
    tables = stored(rates.mapInPandas(_with_tables, "source string, rate double, first int, chances array<double>"),
                    "mixing-rates").withColumnsRenamed({"source": "_source", "first": "_first", "chances": "_chances"})
    # The stored table's size is known, so Spark broadcasts it only while it is
    # small and otherwise splits a large source over tasks in a shuffled join.
    chance = _uniform(seed, "doc_id", "text")
    copies = F.col("_first") + F.size(F.filter("_chances", lambda c: c <= F.col("_chance")))
    repeated = (docs.withColumn("_chance", chance)
                .join(tables.drop("rate"), F.col("source").eqNullSafe(F.col("_source")))
                .withColumn("_copies", copies).where("_copies > 0")
                .withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("_copies") - 1)))
                .select(*[c for c in docs.columns if c.lower() != "copy"], "copy"))
    return (repeated.withColumn("_place", F.xxhash64(F.lit(seed + 1), "doc_id", "text", "copy"))
            .repartition("_place").sortWithinPartitions("_place").drop("_place"))
