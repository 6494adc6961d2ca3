"""Sharding by rendezvous hashing of record keys over weighted shards.

Every record scores each shard with a hash of (key, shard), scaled by the
shard's weight, and goes to the best one.  The choice depends on the key and
the list of shards alone.  When a shard is added, a record moves only if the
new shard scores best, so nothing moves between the old ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The slots of a shard are counted in this many parts, so that no task has to
# number a whole shard.
PARTS = 1024


def _best(key: Column, weights: Sequence[float]) -> Column:
    def score(shard: int, weight: float) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11)
        uniform = (bits.cast("double") + 0.5) / F.lit(float(1 << 53))
        return F.struct((F.lit(float(weight)) / -F.ln(uniform)).alias("score"),
                        F.lit(shard).alias("shard"))
    return F.array_max(F.array(*[score(s, w) for s, w in enumerate(weights)]))["shard"]


def with_shard(frame: DataFrame, key: str, weights: Sequence[float],
               shard: str = "shard") -> DataFrame:
    """Add the number of each row's shard, 0 to len(weights) - 1.

    A shard receives rows in proportion to its weight.  Rows with equal keys
    share a shard, and so do all rows without a key.  A column that already has
    the name in `shard` is replaced.  An empty table stays empty.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a weight above zero")
    return frame.withColumn(shard, _best(F.col(key), weights))


def with_slot(frame: DataFrame, shard: str, order: Sequence[str], slot: str = "slot") -> DataFrame:
    """Number the rows of each shard from 0 without gaps.

    Rows are dealt into parts by a hash of the `order` columns, counted per
    part, and numbered within it after the parts before.  Rows that are equal
    in these columns are numbered in any order.
    """
    part, before = "_slot_part", "_slot_before"
    parts = frame.withColumn(part, F.pmod(F.xxhash64(*order), F.lit(PARTS)).cast("int"))
    earlier = Window.partitionBy(shard).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (parts.groupBy(shard, part).count()
               .select(shard, part, F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias(before)))
    own = Window.partitionBy(shard, part).orderBy(*order)
    # At most PARTS rows per shard are broadcast, however many rows there are.
    return (parts.join(F.broadcast(offsets), [shard, part])
            .withColumn(slot, F.col(before) + F.row_number().over(own) - 1)
            .drop(part, before))


def shard_manifest(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Place every document in one of `shards` equal shards and describe it there.

    `size` is the UTF-8 length of the text plus a record header of 16 bytes;
    a missing text has length 0 and the checksum of an empty one.
    `grown_shard` is the shard the document would have with one shard more.
    """
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    rows = docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"))
    rows = with_shard(rows, "doc_id", [1.0] * shards)
    rows = with_shard(rows, "doc_id", [1.0] * (shards + 1), "grown_shard")
    return (with_slot(rows, "shard", ["doc_id", "text_crc32"])
            .select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"))
