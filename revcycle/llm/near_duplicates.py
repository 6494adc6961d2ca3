"""Near-duplicate documents by an exact Jaccard join over word shingles.

A document is its set of word shingles.  Shingles are ordered from rare to
common, and two sets that are similar enough must share one of the first few in
that order, so only these prefixes are shuffled.  Pairs that meet there pass
length, positional and suffix filters before their sets are compared, once.

Equal sets count as one.  Large groups of near copies are linked through their
centres first; pairs are then only formed between groups that are still apart,
so that such a group isn't expanded into all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revcycle.llm.bitmaps import likely_members
from revcycle.llm.hashing import mix, shingle_hashes, text_blocks, word_hashes
from revcycle.llm.storage import stored
from revcycle.operators.graph import connected_components

# Counters of the frequency table that orders the shingles, and parts of the
# hash range that the suffix filter compares.
COUNTERS = 1 << 19
SLICES = 64
SPREAD = 64


def _sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for _, _, data, offsets in text_blocks(column):
        hashes, counts = shingle_hashes(*word_hashes(data, offsets), width)
        ends = np.cumsum(counts)
        for start, end in zip(ends - counts, ends):
            part = np.sort(hashes[start:end])
            yield part[np.append(True, part[1:] != part[:-1])] if len(part) else part


def _set_id(shingles: np.ndarray) -> int | None:
    """A hash of the whole set, whatever the order of its members."""
    if not len(shingles):
        return None
    both = np.array([mix(shingles).sum(), shingles.sum() + np.uint64(len(shingles))], dtype=np.uint64)
    return int((mix(both[:1]) ^ both[1:]).view(np.int64)[0])


def shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, n_shingles, set_id, spread) of every document.

    `set_id` is null for an empty set; `spread` counts the shingles in each part
    of the hash range, up to the largest short.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(s), _set_id(s), np.bincount((s >> np.uint64(58)).astype(np.int64), minlength=SPREAD))
                     for s in _sets(batch.column("text"), width)]
            if found:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array([n for n, _, _ in found], pa.int64()),
                     pa.array([i for _, i, _ in found], pa.int64()),
                     pa.FixedSizeListArray.from_arrays(
                         pa.array(np.minimum(np.concatenate([c for _, _, c in found]), 32767), pa.int16()),
                         SPREAD).cast(pa.list_(pa.int16()))],
                    ["doc_id", "n_shingles", "set_id", "spread"])
    id_type = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, n_shingles long, set_id long, spread array<short>")


def shingle_frequencies(docs: DataFrame, width: int) -> np.ndarray:
    """How often shingles occur in all texts, in a table of fixed size indexed by hash.

    Each task counts into a table of its own.  The tables are cut into slices and
    added up in two steps, so that no task receives a slice of every table.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, dtype=np.int64)
        for batch in batches:
            for _, _, data, offsets in text_blocks(batch.column("text")):
                hashes, _ = shingle_hashes(*word_hashes(data, offsets), width)
                counts += np.bincount((hashes >> np.uint64(45)).astype(np.int64), minlength=COUNTERS)
        yield pa.RecordBatch.from_pydict({
            "slice": np.arange(SLICES), "task": np.full(SLICES, TaskContext.get().partitionId() // 256),
            "counts": [part.tobytes() for part in np.split(counts, SLICES)]})

    def add(tables: pa.Table) -> pa.Table:
        total = np.sum([np.frombuffer(c.as_buffer(), np.int64) for c in tables["counts"]], axis=0)
        return tables.slice(0, 1).select(["slice"]).append_column("counts", pa.array([total.tobytes()], pa.binary()))

    tables = docs.select("text").mapInArrow(count, "slice long, task long, counts binary")
    summed = (tables.groupBy("slice", "task").applyInArrow(add, "slice long, counts binary")
              .groupBy("slice").applyInArrow(add, "slice long, counts binary"))
    counts = np.zeros((SLICES, COUNTERS // SLICES), dtype=np.int64)
    for part in summed.collect():
        counts[part["slice"]] = np.frombuffer(part["counts"], np.int64)
    return counts.ravel()


def prefixes(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The rarest shingles of each set: (token, set_id, n, place), place counting from the rarest.

    A set of n shingles keeps n - ceil(n * percent / 100) + 1 of them: two sets
    whose similarity reaches `percent` can't miss each other there.
    """
    frequency = shingle_frequencies(docs, width)
    # Frequency on a fine log scale in the top byte, then the hash: sorting such
    # tokens puts rare shingles first.
    levels = np.minimum(8 * np.log2(np.maximum(frequency, 1)), 255).astype(np.uint64) << np.uint64(56)
    shared = docs.sparkSession.sparkContext.broadcast(levels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen, rows = set(), []
            for shingles in _sets(batch.column("text"), width):
                n, name = len(shingles), _set_id(shingles)
                if name is None or name in seen:
                    continue
                seen.add(name)
                tokens = shared.value[(shingles >> np.uint64(45)).astype(np.int64)] | (
                    shingles & np.uint64((1 << 56) - 1))
                rows.append((np.sort(tokens)[:n - -(-n * percent // 100) + 1].copy(), name, n))
            lengths = [len(tokens) for tokens, _, _ in rows]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([t for t, _, _ in rows]).view(np.int64)),
                     pa.array(np.repeat(np.array([i for _, i, _ in rows], dtype=np.int64), lengths)),
                     pa.array(np.repeat(np.array([n for _, _, n in rows], dtype=np.int32), lengths)),
                     pa.array(np.concatenate([np.arange(k, dtype=np.int32) for k in lengths]))],
                    ["token", "set_id", "n", "place"])
    return docs.select("text").mapInArrow(run, "token long, set_id long, n int, place int")


def _least_common(n: Column, m: Column, percent: int) -> Column:
    """How many shingles sets of sizes n and m must share to reach the similarity."""
    return F.ceil((n + m) * percent / (100 + percent) - 1e-9)


def _may_match(n: Column, place: Column, m: Column, other_place: Column, percent: int) -> Column:
    """Length and positional filters for two sets that share the shingle at these places.

    At the first shingle that two sets share, the places tell how many more
    they can share at most.
    """
    return ((F.least(n, m) * 100 >= F.greatest(n, m) * percent)
            & (F.least(n - place, m - other_place) >= _least_common(n, m, percent)))


def _contents(docs: DataFrame, sets: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """The shingles of the wanted sets: (set_id, shingles)."""
    one_each = stored(sets.join(wanted, "set_id", "left_semi").groupBy("set_id")
                      .agg(F.min("doc_id").alias("_id")).select("_id"), "wanted-sets")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shingles in _sets(batch.column("text"), width):
                yield pa.RecordBatch.from_arrays([pa.array([_set_id(shingles)], pa.int64()),
                                                  pa.array([shingles.view(np.int64)], pa.list_(pa.int64()))],
                                                 ["set_id", "shingles"])

    texts = likely_members(docs.select("doc_id", "text"), "doc_id", one_each)
    texts = texts.join(one_each, F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi").select("text")
    # Rows that repeat a doc_id bring their set, or another, once more.  The sets aren't
    # stored: both joins that need them share one shuffle.
    return texts.mapInArrow(run, "set_id long, shingles array<long>").dropDuplicates(["set_id"])


def _verified(docs: DataFrame, sets: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) of set ids whose sets reach the similarity.

    The suffix filter comes first: wherever two sets put different numbers of
    shingles into a part of the hash range, they differ by at least that many.
    """
    known = sets.where("set_id is not null").dropDuplicates(["set_id"])

    def spread(name: str) -> DataFrame:
        return known.select(F.col("set_id").alias(name), F.col("spread").alias(f"spread_{name}"),
                            F.col("n_shingles").alias(f"n_{name}"))

    apart = F.aggregate(F.zip_with("spread_a", "spread_b", lambda x, y: F.abs(x.cast("int") - y)), F.lit(0), lambda s, x: s + x)
    near = stored(pairs.join(spread("a"), "a").join(spread("b"), "b")
                  .where(apart <= F.col("n_a") + F.col("n_b") - 2 * _least_common(F.col("n_a"), F.col("n_b"), percent))
                  .select("a", "b"), "filtered-pairs")
    wanted = near.select(F.col("a").alias("set_id")).unionAll(near.select("b")).distinct()
    contents = _contents(docs, sets, wanted, width)

    full = (near.join(contents.withColumnsRenamed({"set_id": "a", "shingles": "in_a"}), "a")
            .join(contents.withColumnsRenamed({"set_id": "b", "shingles": "in_b"}), "b"))
    both = F.size(F.array_intersect("in_a", "in_b"))
    return stored(full.where(100 * both >= percent * (F.size("in_a") + F.size("in_b") - both)).select("a", "b"),
                  "set-links")


def _grouped(met: DataFrame, links: DataFrame | None) -> DataFrame:
    """Give each row its set's group, and keep the shingles where groups still meet."""
    if links is None:
        return met.withColumn("grp", F.col("set_id"))
    group = connected_components(links).withColumnsRenamed({"node": "set_id", "component": "_grp"})
    rows = (met.drop("grp").join(group, "set_id", "left")
            .withColumn("grp", F.coalesce("_grp", "set_id")).drop("_grp"))
    there = Window.partitionBy("token")
    return stored(rows.withColumn("_first", F.min("grp").over(there)).withColumn("_last", F.max("grp").over(there))
                  .where("_first <> _last").drop("_first", "_last"), "open-prefixes")


def _pairs_with_centres(met: DataFrame, percent: int) -> DataFrame:
    """One pair per set at most: with the centre it meets most often.

    The centre of a shingle is the set with the most shingles that others have,
    such as the text that a group of edited copies comes from.
    """
    busy = met.groupBy("set_id").agg(F.count("*").alias("meets"))
    centre = F.max(F.struct("meets", "set_id", "n", "place", "grp")).over(Window.partitionBy("token"))
    return (met.join(busy, "set_id").withColumn("c", centre).where("grp <> c.grp")
            .where(_may_match(F.col("n"), F.col("place"), F.col("c.n"), F.col("c.place"), percent))
            .groupBy(F.col("set_id").alias("a"), F.col("c.set_id").alias("b")).count()
            .groupBy("a").agg(F.max_by("b", F.struct("count", "b")).alias("b")))


def _all_pairs(met: DataFrame, percent: int) -> DataFrame:
    """Every pair of sets that meet in different groups."""
    a, b = met.alias("a"), met.alias("b")
    return (a.join(b, (F.col("a.token") == F.col("b.token")) & (F.col("a.grp") < F.col("b.grp"))
                   & _may_match(F.col("a.n"), F.col("a.place"), F.col("b.n"), F.col("b.place"), percent))
            .select(F.col("a.set_id").alias("a"), F.col("b.set_id").alias("b")).distinct())


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least `percent` per cent.

    Returns one row per document: doc_id, n_shingles and component_id, the
    smallest doc_id reachable by links.  Words ignore the case of A to Z.  A text
    with fewer than `width` words is one shingle; a missing text or one without
    words is linked with nothing.  Other columns of `docs` aren't read.
    """
    sets = stored(shingle_sets(docs, width), "set-ids")
    by_token = Window.partitionBy("token").orderBy("set_id")
    met = (prefixes(docs, width, percent)
           .withColumn("before", F.lag("set_id").over(by_token)).withColumn("after", F.lead("set_id").over(by_token))
           .where("before <> set_id or after <> set_id").drop("before", "after"))
    met = _grouped(stored(met, "shared-prefixes"), None)

    # Groups first grow around their centres, then all pairs between the groups
    # that still meet are compared.
    links = None
    for candidates in (_pairs_with_centres, _all_pairs):
        found = _verified(docs, sets, candidates(met, percent), width, percent)
        links = found if links is None else links.unionAll(found)
        if candidates is not _all_pairs:
            met = _grouped(met, links)
    group = connected_components(links).withColumnsRenamed({"node": "set_id", "component": "grp"})
    placed = sets.drop("spread").join(group, "set_id", "left").withColumn("grp", F.coalesce("grp", "set_id"))
    placed = stored(placed, "grouped-documents")
    names = placed.where("grp is not null").groupBy("grp").agg(F.min("doc_id").alias("component_id"))
    return placed.join(names, "grp", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates.

    All columns of `docs` are kept.  Rows that repeat a doc_id stay or go together.
    """
    kept = (near_duplicate_groups(docs, width, percent).where("doc_id <=> component_id")
            .select(F.col("doc_id").alias("_kept")).distinct())
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_kept")), "left_semi")
