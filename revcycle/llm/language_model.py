"""Scoring texts with a hierarchical Pitman-Yor language model over words.

The context of a word is the word before it, or the end of a text for a text's
first word.  Every context has a restaurant in which the words seen there sit at
tables; each table is one customer of the restaurant that all contexts share, and
a table there is one draw from a uniform choice of words.

Gibbs sampling seats the customers anew, sweep by sweep.  Given the totals of
the sweep before, the seatings of different pairs of context and word don't
depend on each other, so each sweep is one parallel pass over the pairs.  A pair
seen once always has one table and isn't seated again.  A text's probability uses
the mean of the predictions after the first sweeps.

The model grows with the corpus, and no task or driver holds its vocabulary.
Texts are kept in chunks of about a million words.  A chunk sends its different
pairs to buckets, which count them, and later asks the buckets for what the model
says of its pairs and words.  Only pairs that occur again are stored as rows, as
all others have one customer and one table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revcycle.llm.hashing import mix, text_blocks, word_hashes
from revcycle.llm.storage import Scratch

DISCOUNT, STRENGTH = 0.6, 20.0
BURN_IN, KEPT = 1, 3
END = np.uint64(0x5EED)
CHUNK_TOKENS = BUCKET_TOKENS = 1 << 20
PARTS = 3  # passes over the pairs; each shuffles its share of them


@dataclass
class Totals:
    """Customers and tables of the shared restaurant."""

    shared_customers: int
    shared_tables: int


def pair_keys(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """One 64-bit key per pair of context and word."""
    return mix(contexts * np.uint64(3) + words)


def bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each key; it rises with the key, so sorted keys are sorted by bucket as well."""
    return ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def _packed(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Cut an array at the offsets; each piece is one binary value, which Spark copies as a whole."""
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [
        None, pa.py_buffer((np.asarray(offsets) * values.itemsize).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


def _flat(rows: pa.Table | pa.RecordBatch, name: str, kind: type) -> np.ndarray:
    """The numbers in a column of packed arrays, end to end."""
    column = rows.column(name)
    pieces = [np.frombuffer(x.as_buffer(), kind) for x in column if x.is_valid]
    return np.concatenate(pieces) if pieces else np.zeros(0, kind)


def _chunks(docs: DataFrame) -> DataFrame:
    """Texts as places in a vocabulary, about a million words a row.

    `places` has every word and end.  For each entry of the vocabulary, `total` counts its
    tokens in training, `followers` the different words after it and `leaders` those before.
    """
    def chunk(rows: pa.RecordBatch, words: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        vocabulary, places = np.unique(words, return_inverse=True)
        size = len(vocabulary)
        texts = rows.column("trained").to_numpy(zero_copy_only=False).astype(bool)
        trained = np.repeat(texts, counts)
        pairs = np.unique((_before(places) * size + places)[trained])
        per_word = [np.bincount(x, minlength=size).astype(np.int32) for x in (places[trained], pairs // size, pairs % size)]
        whole = [*(pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows.column(c)) for c in ("doc_id", "held_out")),
                 *(_packed(x, [0, len(x)]) for x in (texts, counts.astype(np.int32), vocabulary, *per_word, places.astype(np.int32)))]
        return pa.RecordBatch.from_arrays([*whole, pa.array([len(places)])], [
            "doc_id", "held_out", "trained", "n_tokens", "vocabulary", "total", "followers", "leaders", "places", "size"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, parts = 0, []
            for _, last, data, offsets in text_blocks(batch.column("text")):
                words, counts = word_hashes(data, offsets)
                parts.append((np.insert(words, np.cumsum(counts), END), counts + 1))
                if last == batch.num_rows or sum(len(w) for w, _ in parts) >= CHUNK_TOKENS:
                    yield chunk(batch.slice(first, last - first), *(np.concatenate(x) for x in zip(*parts)))
                    first, parts = last, []
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id array<{kind}>, held_out array<boolean>, trained binary, n_tokens binary, "
                           "vocabulary binary, total binary, followers binary, leaders binary, places binary, size long").withColumn("chunk", F.monotonically_increasing_id())


def _before(places: np.ndarray) -> np.ndarray:
    """The place before each one; every text ends with an end, which is the next one's first context."""
    return np.append(places[-1:], places[:-1])


def _by_bucket(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of sorted keys, and the offsets at which each begins and the last ends."""
    dealt = bucket_of(keys, buckets)
    new = np.flatnonzero(np.append(True, dealt[1:] != dealt[:-1])) if len(keys) else np.zeros(0, np.int64)
    return dealt[new], np.append(new, len(keys))


def _sent_pairs(chunks: DataFrame, buckets: int, part: int, full: bool) -> DataFrame:
    """Each chunk's different pairs in one of the parts of all buckets, one row per chunk and bucket.

    `keys` are sorted.  With `full`, context and word take their place, and `n` has twice the
    pair's tokens in training texts, plus one if the pair is in a held-out text too.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1)
                words = _flat(row, "vocabulary", np.uint64)[_flat(row, "places", np.int32)]
                contexts = _before(words)
                keys = pair_keys(contexts, words)
                here = np.flatnonzero(bucket_of(keys, PARTS) == part)
                if not full:
                    keys = np.unique(keys[here])
                    dealt, offsets = _by_bucket(keys, buckets)
                    columns = {"keys": _packed(keys, offsets)}
                elif len(here):
                    trained = np.repeat(_flat(row, "trained", bool), _flat(row, "n_tokens", np.int32))
                    here = here[np.argsort(keys[here])]
                    keys = keys[here]
                    new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
                    seen = np.add.reduceat(trained[here].astype(np.int32), new)
                    n = 2 * seen + (np.diff(np.append(new, len(keys))) > seen)
                    dealt, offsets = _by_bucket(keys[new], buckets)
                    columns = {"contexts": _packed(contexts[here[new]], offsets),
                               "words": _packed(words[here[new]], offsets), "n": _packed(n.astype(np.int32), offsets)}
                if len(here):
                    yield pa.RecordBatch.from_pydict({
                        "bucket": pa.array(dealt), "chunk": pa.array(np.repeat(batch.column("chunk")[at].as_py(), len(dealt))), **columns})
    used = ["chunk", "vocabulary", "places", *(["trained", "n_tokens"] if full else [])]
    return chunks.select(used).mapInArrow(run, "bucket long, chunk long, " + (
        "contexts binary, words binary, n binary" if full else "keys binary"))


def _shared_pairs(sent: DataFrame) -> DataFrame:
    """Pairs seen more than once in training, or once there and in a held-out text.

    `n` counts a pair's tokens in training and `more` the chunks with such tokens, but for the first.
    Other pairs need no row: one in a training text has one token, one in a held-out text none.
    """
    def run(rows: pa.Table) -> pa.Table:
        contexts, words, n = _flat(rows, "contexts", np.uint64), _flat(rows, "words", np.uint64), _flat(rows, "n", np.int32)
        keys = pair_keys(contexts, words)
        order = np.argsort(keys)
        keys, n = keys[order], n[order].astype(np.int64)
        new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        total, chunks, held = (np.add.reduceat(x.astype(np.int64), new) for x in (n >> 1, n > 1, n & 1))
        kept = (total > 1) | (total == 1) & (held > 0)
        at = order[new[kept]]
        return pa.table({"bucket": np.repeat(rows.column("bucket")[0].as_py(), len(at)), "context": contexts[at].view(np.int64),
                         "word": words[at].view(np.int64), "n": total[kept], "more": chunks[kept] - 1})
    return sent.groupBy("bucket").applyInArrow(run, "bucket long, context long, word long, n long, more long")


def _word_counts(chunks: DataFrame) -> DataFrame:
    """Tokens in training, and followers and leaders summed over the chunks, of each word."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, followers, leaders = (_flat(batch, c, np.int32) for c in ("total", "followers", "leaders"))
            yield pa.RecordBatch.from_arrays([pa.array(x[total > 0]) for x in (
                _flat(batch, "vocabulary", np.uint64).view(np.int64), total, followers, leaders)],
                ["word", "total", "followers", "leaders"])
    return (chunks.select("vocabulary", "total", "followers", "leaders").mapInArrow(run, "word long, total int, followers int, leaders int")
            .groupBy("word").agg(*[F.sum(c).alias(c) for c in ("total", "followers", "leaders")]))


def seat(n: np.ndarray, opening: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Seat n customers who ask for one word, for many words at once; returns their tables.

    `opening` weighs a new table.  The first customers are seated one by one,
    later ones in blocks of an eighth of those already there; a block opens its
    expected number of tables, rounded up or down at random.  Every word draws
    from a seed of its own, so the outcome doesn't depend on its neighbours.
    """
    tables = np.minimum(n, 1)
    seated = tables.copy()
    active = np.flatnonzero(n > 1)
    while len(active):
        seeds = mix(seeds + np.uint64(1))
        new = opening[active]
        chance = new / (new + np.maximum(seated[active] - DISCOUNT * tables[active], 1e-9))
        block = np.minimum(np.maximum(seated[active] // 8, 1), n[active] - seated[active])
        draw = (seeds[active] >> np.uint64(11)) / 2.0 ** 53
        tables[active] += np.floor(block * chance + draw).astype(np.int64)
        seated[active] += block
        active = active[seated[active] < n[active]]
    return tables


def parent_chance(shared: np.ndarray | int | Column, shared_tables: np.ndarray | int | Column, totals: Totals,
                  words: int) -> np.ndarray | float | Column:
    """A word's chance in the shared restaurant; unseen words have no customers there."""
    fresh = (STRENGTH + DISCOUNT * totals.shared_tables) / (words + 1)
    return (shared - DISCOUNT * shared_tables + fresh) / (STRENGTH + totals.shared_customers)


def _seated(rows: DataFrame, n: str, sweep: int) -> DataFrame:
    """Seat the customers that column `n` counts; `opening` gives way to their tables, `tables<sweep>`."""
    kept = [c for c in rows.columns if c != "opening"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                seeds = np.full(batch.num_rows, sweep, dtype=np.uint64)
                for name in kept:
                    if name in ("context", "word"):
                        seeds = mix(seeds * np.uint64(3) + batch.column(name).to_numpy(zero_copy_only=False).view(np.uint64))
                tables = seat(batch.column(n).to_numpy(zero_copy_only=False),
                              batch.column("opening").to_numpy(zero_copy_only=False), seeds)
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(tables)],
                                                 [*kept, f"tables{sweep}"])
    types = dict(rows.dtypes)
    return rows.mapInArrow(run, ", ".join(f"{c} {types[c]}" for c in kept) + f", tables{sweep} long")


def _with_tables(frame: DataFrame, key: str, repeated: DataFrame, sweeps: list[int]) -> DataFrame:
    """Add `asked<sweep>`: the tables of each context, or all contexts' tables for each word, after the sweeps.

    Each pair has one table, which `seen` counts, and repeated pairs may have more.
    """
    more = repeated.groupBy(key).agg(*[F.sum(F.col(f"tables{s}") - 1).alias(f"_more{s}") for s in sweeps])
    return frame.join(more.hint("shuffle_hash"), key, "left").select(
        *(frame[c] for c in frame.columns),
        *[(F.col("seen") + F.coalesce(f"_more{s}", F.lit(0))).alias(f"asked{s}") for s in sweeps])


def _sweep(repeated: DataFrame, contexts: DataFrame, shared: DataFrame, totals: Totals, words: int,
           sweep: int, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """Seat the repeated pairs and then the shared restaurant anew, given the sweep before."""
    last = sweep - 1
    at_context = _with_tables(contexts, "context", repeated, [last]).select("context", F.col(f"asked{last}").alias("_tables"))
    at_word = shared.select("word", parent_chance(F.col(f"asked{last}"), F.col(f"tables{last}"), totals, words).alias("_parent"))
    opening = (STRENGTH + DISCOUNT * F.col("_tables")) * F.col("_parent")
    repeated = scratch.stored(_seated(
        repeated.join(at_context.hint("shuffle_hash"), "context").join(at_word.hint("shuffle_hash"), "word").select(
            *repeated.columns, opening.alias("opening")), "n", sweep), f"seated-pairs-{sweep}")
    fresh = (STRENGTH + DISCOUNT * totals.shared_tables) / (words + 1)
    asked = _with_tables(shared, "word", repeated, [sweep]).withColumn("opening", F.lit(fresh))
    shared = scratch.stored(_seated(asked, f"asked{sweep}", sweep), f"shared-tables-{sweep}")
    scratch.drop(f"seated-pairs-{last}", f"shared-tables-{last}")
    return repeated, shared


@dataclass
class Model:
    """What the kept sweeps say.

    A word's chance in a context is its chance in the shared restaurant times the
    context's share for new tables, plus the context's own customers for the word.
    `pairs` has the latter (own) for shared pairs.  `words` has the columns that
    `unseen` names, with its values for words that training lacks.
    """

    pairs: DataFrame
    words: DataFrame
    unseen: dict[str, float]
    total: int
    size: int


def _trained(chunks: DataFrame, pairs: DataFrame, scratch: Scratch) -> Model:
    """Seat all customers, sweep by sweep."""
    counts = _word_counts(chunks)
    for key, column in (("context", "followers"), ("word", "leaders")):  # a pair counts once, not once per chunk
        again = pairs.where("more > 0").groupBy(F.col(key).alias("word")).agg(F.sum("more").alias("_again"))
        counts = counts.join(again.hint("shuffle_hash"), "word", "left").withColumn(
            column, F.col(column) - F.coalesce("_again", F.lit(0))).drop("_again")
    counts = scratch.stored(counts, "word-counts")
    # Every word and end is the context of one token, so a context has as many customers as tokens.
    contexts = counts.select(F.col("word").alias("context"), F.col("total").alias("customers"), F.col("followers").alias("seen"))
    shared = counts.select("word", "total", F.col("leaders").alias("seen"), F.col("leaders").alias("asked0"),
                           F.lit(1).cast("long").alias("tables0"))
    total, entries, words = shared.agg(F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.sum("seen"), F.lit(0)),
                                       F.count("*")).first()
    repeated = pairs.where("n > 1").drop("more").withColumn("tables0", F.lit(1).cast("long"))
    history = [Totals(entries, words)]
    for sweep in range(1, BURN_IN + KEPT + 1):
        repeated, shared = _sweep(repeated, contexts, shared, history[-1], words, sweep, scratch)
        history.append(Totals(*shared.agg(F.coalesce(F.sum(f"asked{sweep}"), F.lit(0)),
                                          F.coalesce(F.sum(f"tables{sweep}"), F.lit(0))).first()))

    kept = list(range(BURN_IN + 1, BURN_IN + KEPT + 1))
    room = STRENGTH + F.col("customers")
    at_context = _with_tables(contexts, "context", repeated, kept).select(F.col("context").alias("word"), room.alias("room"), *[
        ((STRENGTH + DISCOUNT * F.col(f"asked{s}")) / room / KEPT).alias(f"share{s}") for s in kept])
    at_word = shared.select("word", F.col("total").cast("double"), *[
        parent_chance(F.col(f"asked{s}"), F.col(f"tables{s}"), history[s], words).alias(f"parent{s}") for s in kept])
    tables = sum((F.col(f"tables{s}") for s in kept), F.lit(0)) / KEPT
    own = (pairs.where("n = 1").select("bucket", "context", "word", F.lit(1 - DISCOUNT).alias("own"))
           .unionAll(repeated.select("bucket", "context", "word", (F.col("n") - DISCOUNT * tables).alias("own"))))
    unseen = {"total": 0.0, "room": STRENGTH, **{f"share{s}": 1 / KEPT for s in kept},
              **{f"parent{s}": float(parent_chance(0, 0, history[s], words)) for s in kept}}
    model = Model(scratch.stored(own, "own-customers"),
                  scratch.stored(at_word.join(at_context.hint("shuffle_hash"), "word"), "word-chances"), unseen, total, words)
    scratch.drop("word-counts", "shared-pairs", f"seated-pairs-{kept[-1]}", f"shared-tables-{kept[-1]}")
    return model


def _answers(asked: DataFrame, known: DataFrame, missing: dict[str, float]) -> DataFrame:
    """Look up the `keys` of each asking row among the known words or pairs of its bucket.

    The answer has a list per column of `missing`, in the order of the keys.
    """
    def run(asks: pa.Table, rows: pa.Table) -> pa.Table:
        words = rows.column("word").to_numpy().view(np.uint64)
        keys = pair_keys(rows.column("context").to_numpy().view(np.uint64), words) if "context" in rows.column_names else words
        order = np.argsort(keys)
        keys, wanted = np.append(keys[order], np.uint64(0)), _flat(asks, "keys", np.uint64)
        at = np.searchsorted(keys[:-1], wanted)
        at[keys[at] != wanted] = len(order)
        offsets = np.append(0, np.cumsum(pc.binary_length(asks.column("keys")).to_numpy() // 8))
        return pa.table({"chunk": asks.column("chunk"), "bucket": asks.column("bucket"), **{
            c: _packed(np.append(rows.column(c).to_numpy()[order], value)[at], offsets) for c, value in missing.items()}})
    return asked.groupBy("bucket").cogroup(known.groupBy("bucket")).applyInArrow(
        run, "chunk long, bucket long, " + ", ".join(f"{c} binary" for c in missing))


def _asked_words(chunks: DataFrame, buckets: int) -> DataFrame:
    """The vocabulary of each chunk, one row per chunk and bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                keys = _flat(batch.slice(at, 1), "vocabulary", np.uint64)
                dealt, offsets = _by_bucket(keys, buckets)
                yield pa.RecordBatch.from_arrays([
                    pa.array(dealt), pa.array(np.repeat(batch.column("chunk")[at].as_py(), len(dealt))),
                    _packed(keys, offsets)], ["bucket", "chunk", "keys"])
    return chunks.select("chunk", "vocabulary").mapInArrow(run, "bucket long, chunk long, keys binary")


def _scored(chunks: DataFrame, answers: DataFrame, kind: str) -> DataFrame:
    """Add up the chances of every text's tokens, given what was answered about each chunk's words and pairs."""
    def run(chunk: pa.Table, found: pa.Table) -> pa.Table:
        found = found.sort_by("bucket")
        word = {c: _flat(found, c, np.float64) for c in found.column_names if c not in ("chunk", "bucket", "own")}
        places, counts = _flat(chunk, "places", np.int32), _flat(chunk, "n_tokens", np.int32)
        words, contexts = _flat(chunk, "vocabulary", np.uint64)[places], _before(places)
        _, pair = np.unique(pair_keys(_before(words), words), return_inverse=True)
        own = _flat(found, "own", np.float64)[pair]
        alone = np.isnan(own)
        own[alone] = (1 - DISCOUNT) * np.repeat(_flat(chunk, "trained", bool), counts)[alone]
        chance = own / word["room"][contexts]
        for c in word:
            if c.startswith("share"):
                chance += word[c][contexts] * word[c.replace("share", "parent")][places]
        total = word["total"][places]
        starts = np.cumsum(counts) - counts
        ids, held = (chunk.column(c).combine_chunks().flatten() for c in ("doc_id", "held_out"))
        return pa.table({"doc_id": ids, "held_out": held, "n_tokens": counts.astype(np.int64),
                         "n_known": np.add.reduceat((total > 0).astype(np.int64), starts),
                         "ones": np.add.reduceat(np.log10(total + 1), starts), "score": np.add.reduceat(np.log10(chance), starts)})
    return chunks.select("chunk", "doc_id", "held_out", "trained", "n_tokens", "vocabulary", "places").groupBy("chunk").cogroup(
        answers.groupBy("chunk")).applyInArrow(
        run, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, ones double, score double")


def language_model_scores(docs: DataFrame, held_out: Column) -> DataFrame:
    """Train on the documents where `held_out` is false, and score every whole text.

    Returns one row per document: doc_id, held_out, n_tokens (words and one end),
    n_known (tokens seen in training), train_tokens, base_score (the log10
    probability under smoothed word frequencies), score (the model's) and
    perplexity per token.  Words ignore the case of A to Z.  A missing text counts
    as empty and consists of its end.  Without training texts, every word is new.
    """
    scratch = Scratch(docs.sparkSession)
    chunks = scratch.stored(_chunks(docs.select(
        "doc_id", "text", held_out.alias("held_out"), F.coalesce(~held_out, F.lit(False)).alias("trained"))), "chunks")
    size = chunks.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    buckets = PARTS * (16 + size // BUCKET_TOKENS)

    parts = range(PARTS)
    pairs = reduce(DataFrame.unionAll, [
        scratch.stored(_shared_pairs(_sent_pairs(chunks, buckets, part, True)), "shared-pairs") for part in parts])
    model = _trained(chunks, pairs, scratch)
    per_part = buckets // PARTS
    own = reduce(DataFrame.unionAll, [scratch.stored(_answers(
        _sent_pairs(chunks, buckets, part, False), model.pairs.where(F.col("bucket").between(part * per_part, (part + 1) * per_part - 1)),
        {"own": float("nan")}), "pair-answers") for part in parts])
    scratch.drop("own-customers")

    high = F.shiftrightunsigned("word", 32)
    words = model.words.withColumn("bucket", F.shiftright(high * buckets, 32))
    kind = docs.schema["doc_id"].dataType.simpleString()
    scores = []
    for part in parts:
        mine = F.pmod(F.xxhash64("chunk"), F.lit(PARTS)) == part
        answers = _answers(_asked_words(chunks.where(mine), buckets), words, model.unseen)
        scores.append(scratch.stored(_scored(chunks.where(mine), own.where(mine).unionByName(answers, allowMissingColumns=True), kind),
                                     "scores"))
    scratch.drop("chunks", "pair-answers", "word-chances")
    return reduce(DataFrame.unionAll, scores).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.total).cast("long").alias("train_tokens"),
        (F.col("ones") - F.col("n_tokens") * float(np.log10(model.total + model.size + 1))).alias("base_score"),
        "score", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"))
