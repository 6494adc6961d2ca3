"""Removing passages that occur more than once, by hashes of spans that meet at anchors.

A byte goes when it lies in a string of `SPAN` bytes that also starts somewhere
else.  Comparing the strings at every byte would multiply the corpus, so each
span picks an anchor, the place inside it with the smallest hash of a short
gram.  Equal spans pick the same place, so only spans around equal grams have
to be compared.

Neighbouring spans with one anchor form a run.  Runs that occur again as a
whole are found by their hashes.  Where the text around a shared gram differs,
the spans are told apart in chunks of `CHUNK` neighbours, numbered from the
anchor.  If the bytes that a chunk's spans have in common occur only once, none
of them is repeated; if all the bytes they cover occur again, each of them is.
Only the chunks between, where copies begin to differ, have their spans counted
one by one.  No step needs all surroundings of a passage in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revcycle.llm.bitmaps import BITS, collect_bitmap, contains
from revcycle.llm.hashing import mix, text_blocks
from revcycle.llm.storage import stored

SPAN, GRAM, HALF, CHUNK = 200, 64, 128, 16
MARK_WORDS = (SPAN - GRAM) // 64 + 1  # 64-bit words for one bit per span of a run
_BYTES, _FACTOR = mix(np.arange(1, 257, dtype=np.uint64)), np.uint64(0x9E3779B97F4A7C15)
SLOTS_PER_KEY, MOST_SLOT_BITS = 64, 28
PLACE = np.uint64((1 << 32) - 1)


class Runs(NamedTuple):
    """Runs of spans with one anchor, which lies `reach` bytes after the start of the first span."""

    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    reach: np.ndarray
    gram: np.ndarray
    content: np.ndarray

    def where(self, keep: np.ndarray) -> Runs:
        return Runs(*(x[keep] for x in self))


def rolling(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all stretches of GRAM and of HALF bytes, built up by doubling."""
    hashes, size, grams = _BYTES[data], 1, None
    while size < HALF:
        left = hashes[:-size] * _FACTOR
        left += hashes[size:]
        left ^= left >> np.uint64(32)
        hashes = left
        size *= 2
        grams = hashes if size == GRAM else grams
    return grams, hashes


def stretch(halves: np.ndarray, start: np.ndarray, width: int) -> np.ndarray:
    """Hashes of the `width` bytes from each start, HALF to twice as many, as two overlapping halves."""
    return mix(halves[start] * np.uint64(3) + halves[start + width - HALF]).view(np.int64)


def anchors(grams: np.ndarray) -> np.ndarray:
    """For each span, the place of the smallest gram hash inside it, the first of equal ones."""
    low = (grams & ~PLACE) | np.arange(len(grams), dtype=np.uint64)
    size, inside = 1, SPAN - GRAM + 1
    while 2 * size <= inside:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    rest = inside - size
    return (np.minimum(low[:len(low) - rest], low[rest:]) & PLACE).astype(np.int64)


def runs(data: np.ndarray, offsets: np.ndarray) -> tuple[Runs, np.ndarray]:
    """The runs of a block of texts, and the hashes of its stretches of HALF bytes."""
    if len(data) < SPAN:
        return Runs(*(np.zeros(0, dtype=np.int64) for _ in Runs._fields)), np.zeros(0, dtype=np.uint64)
    grams, halves = rolling(data)
    anchor = anchors(grams)
    text = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))
    inside = text[:len(anchor)] == text[SPAN - 1:]
    cuts = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (text[1:len(anchor)] != text[:len(anchor) - 1])
                                    | (inside[1:] != inside[:-1])))
    length = np.diff(np.append(cuts, len(anchor)))
    start, length = cuts[inside[cuts]], length[inside[cuts]]
    ends = stretch(halves, start, SPAN).view(np.uint64), stretch(halves, start + length - 1, SPAN).view(np.uint64)
    content = mix(mix(ends[0]) * np.uint64(3) + ends[1] + length.astype(np.uint64))
    return Runs(text[start], start, length, anchor[start] - start, grams[anchor[start]].view(np.int64),
                content.view(np.int64)), halves


def _marked(bitmap: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether each value is marked, or shares its place with one that is."""
    return contains(bitmap, _slots(values, (len(bitmap) * 8).bit_length() - 1))


def _slots(values: np.ndarray, bits: int) -> np.ndarray:
    return (mix(values.view(np.uint64)) >> np.uint64(64 - bits)).astype(np.int64)


def _grams(texts: DataFrame) -> DataFrame:
    """(gram, n): how many runs each batch has around each gram."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [runs(data, offsets)[0].gram for _, _, data, offsets in text_blocks(batch.column("text"))]
            if found:
                grams, n = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_pydict({"gram": grams, "n": n.astype(np.int64)})
    return texts.select("text").mapInArrow(run, "gram long, n long")


def _bitmap(values: DataFrame) -> np.ndarray:
    """A bitmap of a stored column of integers.

    It has 64 places or more for each of up to 4 million values, in 2 to 32 MB.
    With more values, more strangers pass; the joins that follow drop them.
    """
    bits = min(max((values.count() * SLOTS_PER_KEY).bit_length(), BITS), MOST_SLOT_BITS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"slot": _slots(batch.column(0).to_numpy(zero_copy_only=False), bits)})
    return collect_bitmap(values.mapInArrow(run, "slot long"), bits)


def _runs_with(texts: DataFrame, grams: DataFrame) -> DataFrame:
    """The runs around the given grams, and a few others."""
    marks = texts.sparkSession.sparkContext.broadcast(_bitmap(grams))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, data, offsets in text_blocks(batch.column("text")):
                found, _ = runs(data, offsets)
                found = found.where(_marked(marks.value, found.gram))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").take(pa.array(first + found.text)),
                     pa.array((found.start - offsets[found.text]).astype(np.int64)), pa.array(found.length.astype(np.int32)),
                     pa.array(found.reach.astype(np.int32)), pa.array(found.gram), pa.array(found.content)],
                    ["key", "start", "length", "reach", "gram", "content"])
    return texts.mapInArrow(run, "key long, start long, length int, reach int, gram long, content long")


def chunks(found: Runs, halves: np.ndarray) -> tuple[np.ndarray, ...]:
    """The chunks of runs: run, number, hash of the shared bytes, hash of all bytes, and whether the run has all spans.

    Chunk k has the spans that start 16k to 16k + 15 bytes before the anchor.
    """
    last = found.reach // CHUNK
    n = last - (found.reach - found.length + 1) // CHUNK + 1
    run = np.repeat(np.arange(len(n)), n)
    chunk = last[run] - (np.arange(len(run)) - np.repeat(np.cumsum(n) - n, n))
    nearest = (found.start + found.reach)[run] - chunk * CHUNK
    core = stretch(halves, nearest, SPAN - CHUNK + 1)
    farthest = nearest - CHUNK + 1
    full = (farthest >= found.start[run]) & (nearest < (found.start + found.length)[run])
    whole = np.zeros(len(run), dtype=np.int64)
    whole[full] = stretch(halves, farthest[full], SPAN + CHUNK - 1)
    return run, chunk, core, whole, full


def _chunks_of(texts: DataFrame, contested: np.ndarray) -> DataFrame:
    """(content, chunk, core, whole) for each chunk of the runs whose content is marked."""
    marks = texts.sparkSession.sparkContext.broadcast(contested)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_blocks(batch.column("text")):
                found, halves = runs(data, offsets)
                found = found.where(_marked(marks.value, found.content))
                if len(found.text):
                    of, chunk, core, whole, full = chunks(found, halves)
                    yield pa.RecordBatch.from_pydict({"content": found.content[of], "chunk": chunk.astype(np.int32),
                                                      "core": core, "whole": pa.array(whole, mask=~full)})
    return texts.select("text").mapInArrow(run, "content long, chunk int, core long, whole long")


def _spans_of(texts: DataFrame, contested: np.ndarray, cores: np.ndarray) -> DataFrame:
    """(content, back, span) for each span, `back` bytes before its anchor, in the chunks whose core is marked too."""
    marks = texts.sparkSession.sparkContext.broadcast((contested, cores))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chosen, wanted = marks.value
        for batch in batches:
            for _, _, data, offsets in text_blocks(batch.column("text")):
                found, halves = runs(data, offsets)
                found = found.where(_marked(chosen, found.content))
                if not len(found.text):
                    continue
                of, chunk, core, _, _ = chunks(found, halves)
                keep = _marked(wanted, core)
                of = np.repeat(of[keep], CHUNK)
                back = (chunk[keep, None] * CHUNK + np.arange(CHUNK)).ravel()
                inside = (back <= found.reach[of]) & (back > (found.reach - found.length)[of])
                of, back = of[inside], back[inside]
                yield pa.RecordBatch.from_pydict({
                    "content": found.content[of], "back": back.astype(np.int32),
                    "span": stretch(halves, (found.start + found.reach)[of] - back, SPAN)})
    return texts.select("text").mapInArrow(run, "content long, back int, span long")


def _repeated(rows: DataFrame, column: str) -> DataFrame:
    """The values of a column that `n` counts more than once in total."""
    return rows.where(F.col(column).isNotNull()).groupBy(column).agg(F.sum("n").alias("n")).where("n > 1").select(column)


def _partly_repeated(texts: DataFrame, contested: DataFrame) -> DataFrame:
    """(content, marks): which spans of the runs that occur once are repeated elsewhere, as bits from the anchor back."""
    contents = _bitmap(contested)
    pieces = stored(_chunks_of(texts, contents).groupBy("content", "chunk").agg(
        F.first("core").alias("core"), F.first("whole").alias("whole"), F.count("*").alias("n")), "run-chunks")
    # Runs that occur again as a whole go anyway, so only chunks seen once need an answer.
    # Chunks cut short have no hash of the whole; that of their core spreads them over the tasks and matches nothing.
    matched = stored(pieces.where("n = 1").join(_repeated(pieces, "core"), "core", "left_semi")
                     .select("content", "chunk", "core", F.coalesce("whole", F.xxhash64("core")).alias("whole"))
                     .join(_repeated(pieces, "whole").withColumn("all", F.lit(True)), "whole", "left"), "matched-chunks")
    unclear = stored(matched.where("all is null").select("core").distinct(), "unclear-chunks")
    spans = stored(_spans_of(texts, contents, _bitmap(unclear)).groupBy("content", "back").agg(
        F.first("span").alias("span"), F.count("*").alias("n")), "unclear-spans")
    single = spans.where("n = 1").join(_repeated(spans, "span"), "span", "left_semi")
    bits = (matched.where("all").select("content", (F.col("chunk") * CHUNK).alias("back"), F.lit((1 << CHUNK) - 1).alias("bits"))
            .unionAll(single.select("content", "back", F.lit(1).alias("bits"))))
    return bits.groupBy("content").agg(F.array(*[
        F.expr(f"bit_or(if(back div 64 = {k}, shiftleft(cast(bits as long), back % 64), 0L))")
        for k in range(MARK_WORDS)]).alias("marks"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, found in zip(batch.column("text").cast(pa.large_binary()), batch.column("runs").to_pylist()):
            data = np.frombuffer(text.as_buffer(), np.uint8) if text.is_valid else np.zeros(0, np.uint8)
            edges = np.zeros(len(data) + 1, dtype=np.int64)
            for one in found or ():
                starts = one["start"] + (np.arange(one["length"]) if one["marks"] is None else one["reach"] - np.flatnonzero(
                    np.unpackbits(np.array(one["marks"], np.int64).view(np.uint8), bitorder="little")))
                np.add.at(edges, starts, 1)
                np.add.at(edges, starts + SPAN, -1)
            gone = np.cumsum(edges)[:-1] > 0
            spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            kept = data[~gone].tobytes()
            rows.append((len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest(), kept))
        if rows:
            sizes, removed, spans, digests, kept = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(spans, pa.int64()), pa.array(digests), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def cut_repeats(docs: DataFrame) -> DataFrame:
    """Cut every repeated span of 200 bytes out of the documents.

    Returns one row per document: doc_id, n_bytes, n_removed, n_spans (maximal
    removed stretches), kept_sha256 and `kept`, the bytes that are left joined
    together.  All occurrences go, the first one too; spans may overlap, also
    within a document, but never cross documents.  Missing texts count as empty.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    repeated = stored(_grams(texts).groupBy("gram").agg(F.sum("n").alias("n")).where("n > 1").select("gram"), "repeated-grams")
    found = stored(_runs_with(texts, repeated), "span-runs")
    distinct = stored(found.groupBy("gram", "content").agg(F.count("*").alias("n")), "distinct-runs")

    differing = distinct.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select("gram")
    contested = stored(distinct.join(differing, "gram", "left_semi").select("content"), "contested-runs")
    states = stored(distinct.select("content", "n").join(_partly_repeated(texts, contested), "content", "left")
                    .where("n > 1 or marks is not null")
                    .select("content", F.when(F.col("n") == 1, F.col("marks")).alias("marks")), "repeated-runs")
    cuts = (found.join(states, "content").groupBy("key")
            .agg(F.collect_set(F.struct("start", "length", "reach", "marks")).alias("runs")))
    id_type = dict(docs.dtypes)["doc_id"]
    return texts.join(cuts, "key", "left").select("doc_id", "text", "runs").mapInArrow(
        _cut, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
