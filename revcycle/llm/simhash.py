"""Near-duplicate documents by SimHash fingerprints compared tile by tile.

Every text becomes a 64-bit fingerprint; texts are linked when few bits differ.
Two fingerprints that differ in at most r bits agree on all but r of any m blocks
of bits, so only fingerprints that agree there are held against each other.  A
group that agrees is cut into tiles by population count, and tile pairs whose
population counts differ by more than r are skipped, because such fingerprints
differ in more than r bits.  The other pairs are compared in full with numpy.

Equal fingerprints count once, so a text with a million copies costs as much as a
text without any.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revcycle.llm.storage import stored
from revcycle.operators.graph import connected_components

SEED = 42
BLANK = re.compile(rb"[\x09-\x0D ]")
PIECE_BYTES = 1 << 20
# Up to this many fingerprints form one tile, and as many may be expected per group.
TILE = 1024
# Fingerprints of one population count in one tile of a larger group.
WIDE_TILE = 8 * TILE
CELLS = 1 << 20


def shingle_hashes(text: bytes, width: int) -> Iterator[np.ndarray]:
    """XXH64 hashes of all runs of `width` words, repeats included, piece by piece.

    Words are lower-cased from A to Z and joined by one blank.  A text with fewer
    words gives one hash of them all, and none without words.
    """
    at, words, whole = 0, [], True
    while at < len(text):
        gap = BLANK.search(text, at + PIECE_BYTES)
        end = gap.start() if gap else len(text)
        words = words[max(0, len(words) - width + 1):] + text[at:end].lower().split()
        at = end
        if len(words) >= width:
            whole = False
            line = b" ".join(words)
            ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
            starts = np.append(0, ends[:-width] + 1)
            yield np.array([xxhash.xxh64_intdigest(line[i:j], SEED)
                            for i, j in zip(starts.tolist(), ends[width - 1:].tolist())], dtype=np.uint64)
    if whole and words:
        yield np.array([xxhash.xxh64_intdigest(b" ".join(words), SEED)], dtype=np.uint64)


def fingerprint(text: bytes, width: int) -> int:
    """A bit is set when more than half of the shingle hashes have it; 0 without words."""
    votes, n = np.zeros(64, dtype=np.int64), 0
    for hashes in shingle_hashes(text, width):
        n += len(hashes)
        for part in np.split(hashes, range(1 << 15, len(hashes), 1 << 15)):
            votes += np.unpackbits(part.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * votes > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, width: int = 4) -> DataFrame:
    """(doc_id, fingerprint) of every document, the fingerprint as a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_buffer().to_pybytes() if text.is_valid else b"", width)
                     for text in batch.column("text").cast(pa.large_binary())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.int64())],
                                             ["doc_id", "fingerprint"])
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {dict(docs.dtypes)['doc_id']}, fingerprint long")


def block_masks(radius: int, rows: int) -> list[int]:
    """Masks of bits on which fingerprints within the radius can agree, as signed longs.

    The 64 bits are cut into m blocks, and each mask leaves out `radius` of them:
    any two fingerprints within the radius agree under one mask at least.  m grows
    with the rows, so that about a tile's worth of them agree by chance.
    """
    blocks = radius + 1
    while blocks < 12 and rows >> 64 * (blocks - radius) // blocks > TILE:
        blocks += 1
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [mask - (1 << 64) if mask >> 63 else mask
            for mask in map(sum, combinations(parts, blocks - radius))]


def _spanning(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewer links that connect the same values: each value with the smallest it can reach."""
    values, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = np.split(places, 2)
    label = np.arange(len(values))
    while True:
        low = label.copy()
        np.minimum.at(low, a, label[b])
        np.minimum.at(low, b, label[a])
        low = low[low]
        if np.array_equal(low, label):
            linked = label != np.arange(len(values))
            return values[linked], values[label[linked]]
        label = low


def compare_tiles(x: np.ndarray, y: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links between two tiles of fingerprints, found by exclusive-or and bit counts."""
    step = max(1, CELLS // len(y))
    for first in range(0, len(x), step):
        rows = x[first:first + step]
        i, j = np.nonzero(np.bitwise_count(rows[:, None] ^ y) <= radius)
        differ = rows[i] != y[j]
        if differ.any():
            yield _spanning(rows[i[differ]], y[j[differ]])


def fingerprint_links(prints: DataFrame, radius: int, rows: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within the radius of each other.

    `prints` has the column `fingerprint` without repeats, and about `rows` rows.
    Large groups are dealt to many tasks: one side of the tile pairs is spread by
    part, the other is sent to every part.
    """
    masks = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
                      for i, m in enumerate(block_masks(radius, rows))])
    keyed = prints.select("fingerprint", F.inline(masks))
    groups = keyed.groupBy("mask", "bits").agg(F.count("*").alias("n")).where("n > 1")
    large = F.col("n") > TILE
    parts = F.ceil(F.col("n") / WIDE_TILE).cast("int")
    tiles = (keyed.join(groups, ["mask", "bits"])
             .select("mask", "bits", "fingerprint", parts.alias("parts"),
                     F.when(large, F.bit_count("fingerprint")).otherwise(0).alias("ones"),
                     F.pmod(F.xxhash64("fingerprint"), parts).cast("int").alias("part"))
             .groupBy("mask", "bits", "parts", "ones", "part").agg(F.collect_list("fingerprint").alias("tile")))
    other = tiles.select("mask", "bits", F.col("ones").alias("other_ones"), F.col("part").alias("other_part"),
                         F.col("tile").alias("other"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    pairs = (tiles.join(other, ["mask", "bits", "part"])
             .where(F.col("other_ones").between(F.col("ones"), F.col("ones") + radius))
             .where("ones < other_ones or part <= other_part").select("tile", "other"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x, y in zip(batch.column("tile"), batch.column("other")):
                x, y = (side.values.to_numpy().view(np.uint64) for side in (x, y))
                for a, b in compare_tiles(x, y, radius):
                    yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])
    return pairs.mapInArrow(run, "a long, b long")


def simhash_groups(docs: DataFrame, width: int = 4, radius: int = 4) -> DataFrame:
    """Group documents whose fingerprints differ in at most `radius` bits, directly or by a chain.

    Returns one row per document: doc_id, fingerprint (16 hexadecimal digits) and
    component_id, the smallest doc_id of the group.  Missing texts and texts
    without words have fingerprint zero and are linked like any other.  A group
    without any doc_id has a null component_id.  Other columns aren't read.
    """
    prints = stored(fingerprints(docs, width), "fingerprints")
    first = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    links = stored(fingerprint_links(first.select("fingerprint"), radius, first.count()), "fingerprint-links")
    placed = (first.join(connected_components(links).withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")))
    names = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    by_print = placed.join(names, "component").select("fingerprint", "component_id")
    return prints.join(by_print, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
