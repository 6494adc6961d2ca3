"""Finding benchmark items inside documents.

Every item is compared with the windows of a document that have as many words
as the item.  Windows and items get a SimHash fingerprint of their word
shingles.  Fingerprints are cut into blocks so that any two within the radius
differ in few bits of some block.  Each item is entered under all values that
close to its blocks, and a plain join on block values finds every such pair.
The pairs found are then compared shingle by shingle.

Most windows share no shingle with any item.  A bitmap of fixed size, sent to
all tasks, passes only those that could still reach the similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revcycle.llm.bitmaps import BITS, collect_bitmap, contains
from revcycle.llm.hashing import mix, shingle_hashes, text_blocks, word_hashes
from revcycle.llm.storage import stored

# 128 bits in 8 blocks of 16: two fingerprints that differ in at most 31 bits differ in
# at most 3 bits of some block.  Few others do.
RADIUS, BLOCKS, BLOCK_BITS = 31, 8, 16
FLIPS = [sum(1 << b for b in bits) for n in range(RADIUS // BLOCKS + 1) for bits in combinations(range(BLOCK_BITS), n)]

PIECE = "words int, high long, low long, shingles binary"


def _slots(shingles: np.ndarray, words: int) -> np.ndarray:
    """Bitmap places of shingles within items of so many words; 0 words: of any item."""
    return (mix(shingles + np.uint64(words)) >> np.uint64(64 - BITS)).astype(np.int64)


def _needed(size: int, percent: int) -> int:
    """Shingles that two multisets of this size share at least if they are similar enough."""
    return -(-2 * size * percent // (100 + percent))


def _sums(shingles: np.ndarray) -> np.ndarray:
    """Running sums over the shingles of +1 or -1 for each fingerprint bit."""
    hashes = np.stack([mix(shingles), mix(~shingles)], axis=1)
    signs = np.unpackbits(hashes.view(np.uint8), axis=1).astype(np.int32) * 2 - 1
    return np.concatenate([np.zeros((1, signs.shape[1]), np.int32), np.cumsum(signs, axis=0, dtype=np.int32)])


def fingerprints(sums: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """SimHash fingerprints, as two integers each, of runs of `size` shingles."""
    return np.packbits(sums[starts + size] > sums[starts], axis=1).view(np.int64)


def _items(benchmark: DataFrame, width: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, at = [], 0
            ids = batch.column("item_id").to_pylist()
            for _, _, data, offsets in text_blocks(batch.column("text")):
                words, counts = word_hashes(data, offsets)
                shingles, per_text = shingle_hashes(words, counts, width)
                for count, part in zip(counts, np.split(shingles, np.cumsum(per_text)[:-1])):
                    if count:
                        high, low = fingerprints(_sums(part), np.array([0]), len(part))[0]
                        rows.append((ids[at], int(count), int(high), int(low), part.tobytes()))
                    at += 1
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (batch.schema.field("item_id").type, pa.int32(),
                                                                  pa.int64(), pa.int64(), pa.binary()))],
                    ["item_id", "words", "high", "low", "shingles"])
    id_type = dict(benchmark.dtypes)["item_id"]
    return benchmark.select("item_id", "text").mapInArrow(run, f"item_id {id_type}, {PIECE}")


def _bitmap(items: DataFrame) -> np.ndarray:
    """Marks for the shingles of all items, by item length and of any length."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, shingles in zip(batch.column("words").to_pylist(), batch.column("shingles")):
                values = np.frombuffer(shingles.as_buffer(), np.uint64)
                yield pa.RecordBatch.from_pydict({"slot": np.append(_slots(values, words), _slots(values, 0))})
    return collect_bitmap(items.select("words", "shingles").mapInArrow(run, "slot long"))


def _windows(docs: DataFrame, lengths: list[int], bitmap: np.ndarray, width: int, percent: int) -> DataFrame:
    """Windows of the items' lengths in which enough shingles occur in items of that length."""
    marks = docs.sparkSession.sparkContext.broadcast(bitmap)
    by_width: dict[int, list[int]] = {}
    for words in lengths:
        by_width.setdefault(min(words, width), []).append(words)

    def in_text(shingles: np.ndarray, size: int, group: list[int]) -> Iterator[tuple]:
        sums = None
        for words in group:
            m = words - size + 1
            if m > len(shingles):
                continue
            hits = np.append(0, np.cumsum(contains(marks.value, _slots(shingles, words))))
            starts = np.flatnonzero(hits[m:] - hits[:-m] >= _needed(m, percent))
            if len(starts):
                sums = _sums(shingles) if sums is None else sums
                for start, (high, low) in zip(starts, fingerprints(sums, starts, m)):
                    yield int(start), words, int(high), int(low), shingles[start:start + m].tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, data, offsets in text_blocks(batch.column("text")):
                words, counts = word_hashes(data, offsets)
                rows = []
                for size, group in by_width.items():
                    shingles, per_text = shingle_hashes(words, counts, size)
                    ends = np.cumsum(per_text)
                    hits = np.append(0, np.cumsum(contains(marks.value, _slots(shingles, 0))))
                    enough = hits[ends] - hits[ends - per_text] >= _needed(min(group) - size + 1, percent)
                    for i in np.flatnonzero(enough & (counts >= size)):
                        found = in_text(shingles[ends[i] - per_text[i]:ends[i]], size, group)
                        rows += [(first + int(i), *row) for row in found]
                if rows:
                    at, *columns = zip(*rows)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(pa.array(at))]
                        + [pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int32(), pa.int64(), pa.int64(),
                                                                    pa.binary()))],
                        ["doc_id", "start", "words", "high", "low", "shingles"])
    id_type = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, start int, {PIECE}")


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity: each shingle weighs as often as it occurs."""
    values, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = (np.bincount(p, minlength=len(values)) for p in (places[:len(a)], places[len(a):]))
    return float(np.minimum(x, y).sum() / np.maximum(x, y).sum())


def _compare(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [similarity(np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64))
                      for a, b in zip(batch.column("shingles"), batch.column("item_shingles"))]
            rows = batch.select(["doc_id", "item_id", "start", "words"]).append_column("similarity", pa.array(
                values, pa.float64()))
            yield rows.filter(pa.array([v >= percent / 100 for v in values], pa.bool_()))
    return run


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Find the benchmark items that documents contain, whole or nearly so.

    Returns one row per document and item: doc_id, item_id, the best window's
    similarity, its first word (from 0) and its number of words.  Words ignore
    the case of A to Z; items with fewer than `width` words must occur exactly.
    Missing texts and items without words match nothing.  Of equally similar
    windows the first is given; rows that repeat an id count as one document, items
    that repeat one (or have none) as one item.  Edited passages are found as long as
    their fingerprints differ in at most 31 of 128 bits, which at a similarity of 0.8
    nearly all do.
    """
    items = stored(_items(benchmark, width), "benchmark-items")
    lengths = sorted(r[0] for r in items.select("words").distinct().collect())
    windows = stored(_windows(docs, lengths, _bitmap(items), width, percent), "benchmark-windows")

    def blocks(frame: DataFrame, *names: str) -> DataFrame:
        per_long = 64 // BLOCK_BITS
        values = [F.shiftrightunsigned(F.col("high" if i < per_long else "low"), BLOCK_BITS * (i % per_long))
                  .bitwiseAND((1 << BLOCK_BITS) - 1).cast("int") for i in range(BLOCKS)]
        return frame.select(*names, "words", "high", "low", F.posexplode(F.array(*values)).alias("block", "value"))

    # Equal windows, as in copies of a leaked passage, are looked up once.
    distinct = windows.select("words", "high", "low").distinct()
    flips = docs.sparkSession.createDataFrame([(FLIPS,)], "flips array<int>")
    other = (blocks(items, "item_id").withColumnsRenamed({"high": "item_high", "low": "item_low"})
             .crossJoin(F.broadcast(flips)).withColumn("flip", F.explode("flips"))
             .withColumn("value", F.col("value").bitwiseXOR(F.col("flip"))).drop("flips", "flip"))
    distance = F.bit_count(F.col("high").bitwiseXOR(F.col("item_high"))) + F.bit_count(
        F.col("low").bitwiseXOR(F.col("item_low")))
    near = (blocks(distinct).join(other, ["words", "block", "value"]).where(distance <= RADIUS)
            .select("words", "high", "low", "item_id").distinct())
    shingles = items.select(F.col("item_id").alias("_item"), F.col("words").alias("_words"),
                            F.col("shingles").alias("item_shingles"))
    pairs = windows.join(near, ["words", "high", "low"]).join(
        shingles, F.col("item_id").eqNullSafe(F.col("_item")) & (F.col("words") == F.col("_words")))
    id_types = dict(docs.dtypes)["doc_id"], dict(benchmark.dtypes)["item_id"]
    found = pairs.select("doc_id", "item_id", "start", "words", "shingles", "item_shingles").mapInArrow(
        _compare(percent), "doc_id {}, item_id {}, start int, words int, similarity double".format(*id_types))
    best = F.max(F.struct("similarity", (-F.col("start")).alias("back"), "words")).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", "best.similarity", (-F.col("best.back")).alias("first_word"), "best.words")


def drop_leaks(docs: DataFrame, benchmark: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns."""
    leaked = stored(benchmark_leaks(docs, benchmark, width, percent).select(F.col("doc_id").alias("_leaked"))
                    .distinct(), "leaked-documents")
    return docs.join(leaked, F.col("doc_id").eqNullSafe(F.col("_leaked")), "left_anti")
