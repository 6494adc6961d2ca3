"""Exact deduplication by exchanging compressed fingerprints before any text.

Every batch of documents sorts the fingerprints of its texts and sends each
owner of a fingerprint range one Golomb-coded list.  Owners answer with a
bitmap of the fingerprints that other batches hold too.  Only the documents
that are marked this way are shuffled with their text, and compared byte by
byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revcycle.llm.storage import stored

FINGERPRINT_BITS = 48
ROWS_PER_OWNER = 250_000


def golomb_encode(values: np.ndarray, bits: int) -> bytes:
    """Code rising integers below 2**bits by their gaps: remainders, then unary quotients."""
    gaps = np.diff(values.astype(np.int64), prepend=0)
    low = max(0, bits - int(len(values)).bit_length())
    remainders = (gaps[:, None] >> np.arange(low)) & 1
    stops = np.cumsum((gaps >> low) + 1) - 1
    unary = np.zeros(int(stops[-1]) + 1 if len(stops) else 0, dtype=np.uint8)
    unary[stops] = 1
    return np.packbits(np.concatenate([remainders.ravel().astype(np.uint8), unary])).tobytes()


def golomb_decode(coded: bytes, count: int, bits: int) -> np.ndarray:
    """The integers that `golomb_encode` coded."""
    low = max(0, bits - int(count).bit_length())
    flags = np.unpackbits(np.frombuffer(coded, dtype=np.uint8))
    remainders = flags[:count * low].reshape(count, low).astype(np.int64) @ (1 << np.arange(low))
    stops = np.flatnonzero(flags[count * low:])[:count]
    return np.cumsum((np.diff(stops, prepend=-1) - 1 << low) + remainders)


def _digests(owner_bits: int):
    """Digest each batch; its first row carries the lists for all owners."""
    rest = FINGERPRINT_BITS - owner_bits
    message = pa.list_(pa.struct([("owner", pa.int32()), ("start", pa.int32()),
                                  ("count", pa.int32()), ("coded", pa.binary())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition = TaskContext.get().partitionId()
        for number, batch in enumerate(b for b in batches if b.num_rows):
            digests = [hashlib.sha256((t.as_buffer().to_pybytes() if t.is_valid else b"").lower()).digest()
                       for t in batch.column("text").cast(pa.large_binary())]
            prints = np.frombuffer(b"".join(d[:8] for d in digests), dtype=">u8") >> (64 - FINGERPRINT_BITS)
            values, place, held = np.unique(prints.astype(np.int64), return_inverse=True, return_counts=True)
            owners, starts, counts = np.unique(values >> rest, return_index=True, return_counts=True)
            lists = [{"owner": int(o), "start": int(s), "count": int(c),
                      "coded": golomb_encode(values[s:s + c] & ((1 << rest) - 1), rest)}
                     for o, s, c in zip(owners, starts, counts)]
            sender = (partition << 24) + number
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(digests), sender)), pa.array(np.arange(len(digests), dtype=np.int32)),
                 pa.array(place.astype(np.int32)), batch.column("doc_id"), pa.array(digests, pa.binary()),
                 pa.array(held[place] > 1), pa.array([lists] + [None] * (len(digests) - 1), message)],
                ["sender", "row", "place", "doc_id", "digest", "repeated", "lists"])
    return run


def _answers(owner_bits: int):
    """As the owner of a range, mark what more than one batch holds."""
    rest = FINGERPRINT_BITS - owner_bits

    def run(table: pa.Table) -> pa.Table:
        lists = [golomb_decode(coded.as_py(), count.as_py(), rest)
                 for coded, count in zip(table["coded"], table["count"])]
        values, inverse, held = np.unique(np.concatenate(lists), return_inverse=True, return_counts=True)
        marks = np.split(held[inverse] > 1, np.cumsum([len(x) for x in lists])[:-1])
        return pa.table({"sender": table["sender"], "start": table["start"],
                         "marks": pa.array([np.packbits(m).tobytes() for m in marks], pa.binary())})
    return run


def _marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unpack the answers into the places that are marked."""
    for batch in batches:
        for sender, start, marks in zip(*(batch.column(i).to_pylist() for i in range(3))):
            places = np.flatnonzero(np.unpackbits(np.frombuffer(marks, dtype=np.uint8))) + start
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(places), sender, dtype=np.int64)),
                                              pa.array(places.astype(np.int32))], ["sender", "place"])


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Find documents whose texts are equal but for the case of A to Z.

    Returns one row per document: doc_id, keep_id (the largest doc_id with the
    same text), group_size, kept and text_sha256 (of the lower-cased text).  A
    missing text counts as empty.  Of rows equal in text and doc_id one is kept.
    Other columns of `docs` aren't read.
    """
    texts = docs.select("doc_id", "text")
    owner_bits = max(4, (docs.select("doc_id").count() // ROWS_PER_OWNER).bit_length())
    id_type = dict(texts.dtypes)["doc_id"]
    digests = stored(texts.mapInArrow(
        _digests(owner_bits),
        f"sender long, row int, place int, doc_id {id_type}, digest binary, repeated boolean,"
        " lists array<struct<owner int, start int, count int, coded binary>>"), "text-digests")
    marked = (digests.where("lists is not null").select("sender", F.inline("lists"))
              .groupBy("owner").applyInArrow(_answers(owner_bits), "sender long, start int, marks binary")
              .mapInArrow(_marked, "sender long, place int").withColumn("shared", F.lit(True)))
    suspects = stored(digests.drop("lists").join(marked, ["sender", "place"], "left")
                      .where("repeated or shared").select("doc_id", "digest", "sender", "row"), "suspects")

    wanted = suspects.select(F.col("doc_id").alias("_wanted")).distinct()
    lowered = F.translate(F.coalesce("text", F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                          "abcdefghijklmnopqrstuvwxyz")
    equal = (texts.join(wanted, F.col("doc_id").eqNullSafe(F.col("_wanted")), "left_semi")
             .groupBy(lowered.alias("lowered"))
             .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
             .where("group_size > 1")
             .select(F.unhex(F.sha2(F.encode("lowered", "UTF-8"), 256)).alias("digest"), "keep_id", "group_size"))
    first = F.min(F.struct("sender", "row")).alias("first")
    ids = suspects.groupBy("digest", F.col("doc_id").alias("keep_id")).agg(first)
    groups = equal.alias("e").join(ids.alias("i"), F.expr("e.digest = i.digest and e.keep_id <=> i.keep_id")
                                   ).select("e.*", "first")
    alone = F.col("group_size").isNull()
    return digests.join(groups, "digest", "left").select(
        "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.struct("sender", "row") == F.col("first"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
