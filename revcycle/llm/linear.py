"""Linear text classifiers over hashed n-grams, shared by the text filters.

A text's features are the distinct byte n-grams of the whole text, each hashed
to a slot of a table of fixed size.  A model is one weight per slot and a bias,
so it stays a few megabytes whatever the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from revcycle.llm.hashing import text_blocks

Extra = Callable[[np.ndarray, np.ndarray], list[np.ndarray]]


@dataclass(frozen=True)
class Features:
    """How texts become features: a byte mapping, n-gram lengths and table size.

    `extra`, if given, adds features of its own: it gets the bytes of a block
    and the texts' offsets, and returns slot numbers for every text.
    """

    mapping: np.ndarray
    lengths: tuple[int, ...]
    bits: int = 20
    extra: Extra | None = None

    def of(self, column: pa.Array | pa.ChunkedArray) -> Iterator[np.ndarray]:
        """The distinct slots of each text, in the order of the column."""
        seen = np.zeros(1 << self.bits, dtype=np.int32)
        for _, _, data, offsets in text_blocks(column):
            mapped = self.mapping[data].astype(np.uint32)
            grams = []
            rolled = np.zeros(len(mapped), dtype=np.uint32)
            for n in range(1, max(self.lengths) + 1):
                rolled = rolled[:len(mapped) - n + 1] * np.uint32(0x01000193) + mapped[n - 1:] + np.uint32(n)
                if n in self.lengths:
                    slots = (rolled * np.uint32(0x9E3779B1)) >> np.uint32(32 - self.bits)
                    grams.append((n, slots))
            more = self.extra(data, offsets) if self.extra else None
            for i, (start, end) in enumerate(zip(offsets[:-1], offsets[1:])):
                slots = np.concatenate([g[start:max(start, end - n + 1)] for n, g in grams]
                                       + ([more[i].astype(np.uint32)] if more else []))
                order = np.arange(len(slots), dtype=np.int32)
                seen[slots] = order
                yield slots[seen[slots] == order]


class Examples:
    """Feature lists of a bounded training sample, laid end to end."""

    def __init__(self, rows: list[np.ndarray]) -> None:
        self.slots = np.concatenate(rows) if rows else np.zeros(0, np.uint32)
        self.ends = np.cumsum([len(r) for r in rows])

    def __len__(self) -> int:
        return len(self.ends)

    def batch(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Slots of some rows, and for each slot the position of its row among them."""
        starts = np.where(rows > 0, self.ends[rows - 1], 0)
        parts = [self.slots[s:e] for s, e in zip(starts, self.ends[rows])]
        return np.concatenate(parts), np.repeat(np.arange(len(rows)), [len(p) for p in parts])


Gradient = Callable[[np.ndarray, np.ndarray], np.ndarray]


def train(examples: Examples, scale: np.ndarray, gradient: Gradient, steps: int = 375,
          batch_rows: int = 256, rate: float = 0.02, decay: float = 1e-4, bias: float = 0.0,
          seed: int = 1) -> tuple[np.ndarray, float]:
    """Minimise a loss over the examples with Adam; returns slot weights and a bias.

    The result is the mean over the second half of all steps, which evens out
    the noise of single batches.

    `gradient(rows, scores)` gives the loss's slope at each row's score.
    Features count as `scale` of their slot, which is part of the weights
    returned.
    """
    weights = np.zeros(len(scale), dtype=np.float32)
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    side, mean_bias = np.zeros(2), 0.0
    mean = np.zeros_like(weights)
    rng, step, counted = np.random.default_rng(seed), 0, 0
    batches = max(1, len(examples) // batch_rows)
    epochs = -(-steps // batches)
    for epoch in range(epochs):
        for rows in np.array_split(rng.permutation(len(examples)), batches):
            slots, owner = examples.batch(rows)
            scores = np.bincount(owner, (weights * scale)[slots], len(rows)) + bias
            slope = gradient(rows, scores) / len(rows)
            step += 1
            change = np.bincount(slots, slope[owner], len(weights)).astype(np.float32) * scale + decay * weights
            first += 0.1 * (change - first)
            second += 0.01 * (change ** 2 - second)
            even = np.sqrt(1 - 0.99 ** step) / (1 - 0.9 ** step)
            weights -= rate * even * first / (np.sqrt(second) + 1e-8)
            side += [0.1 * (slope.sum() - side[0]), 0.01 * (slope.sum() ** 2 - side[1])]
            bias -= rate * even * side[0] / (np.sqrt(side[1]) + 1e-8)
            if epoch >= epochs // 2:
                counted += 1
                mean += (weights - mean) / counted
                mean_bias += (bias - mean_bias) / counted
    return mean * scale, float(mean_bias)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def in_test_fold(doc_id: str = "doc_id") -> F.Column:
    """True for the fifth of the documents whose labels are never learned from."""
    text = F.coalesce(F.col(doc_id).cast("string"), F.lit(""))
    return F.crc32(F.encode(text, "UTF-8")) % 5 == 0


def sampled(rows: DataFrame, limit: int, *by: str) -> DataFrame:
    """At most `limit` of the rows, chosen by a hash, so every run takes the same ones.

    A threshold on the hash leaves a few more than that, which are then cut to the
    limit, so that no task sees the rows of all partitions.
    """
    chance, count = F.xxhash64(*by), rows.count()
    if count > 2 * limit + 1000:
        share = (limit + 8 * limit ** 0.5 + 100) / count
        rows = rows.where(chance < int((share - 0.5) * 2 ** 64))
    return rows.orderBy(chance, *by).limit(limit)


def fit(sample: DataFrame, features: Features,
        learn: Callable[[Examples, np.ndarray], tuple[np.ndarray, float]]) -> tuple[np.ndarray, float]:
    """Train on a bounded sample of (text, label) in one task; returns weights and bias."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, labels = [], []
        for batch in batches:
            rows += features.of(batch.column("text"))
            labels += batch.column("label").to_pylist()
        if rows:
            weights, bias = learn(Examples(rows), np.array(labels))
            yield pa.RecordBatch.from_pydict({"weights": [weights.astype(np.float32).tobytes()], "bias": [bias]})

    found = (sample.select("text", "label").repartition(1).sortWithinPartitions("label", F.xxhash64("text"))
             .mapInArrow(run, "weights binary, bias double").collect())
    if not found:
        return np.zeros(1 << features.bits, dtype=np.float32), 0.0
    return np.frombuffer(found[0]["weights"], dtype=np.float32), found[0]["bias"]


def with_margin(docs: DataFrame, features: Features, weights: np.ndarray) -> DataFrame:
    """Add the summed weights of every row's features as `_margin`, reading whole texts."""
    model = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [model.value[slots].sum(dtype=np.float64) for slots in features.of(batch.column("text"))]
            yield batch.append_column("_margin", pa.array(sums, pa.float64()))

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField("_margin", DoubleType())]))


def with_score(docs: DataFrame, bias: float) -> DataFrame:
    """Turn `_margin` into the chance of label 1, as `_score`."""
    margin = F.least(F.greatest(F.col("_margin") + bias, F.lit(-500.0)), F.lit(500.0))
    return docs.withColumn("_score", 1 / (1 + F.exp(-margin))).drop("_margin")


def verdicts(scored: DataFrame, threshold: float) -> DataFrame:
    """(doc_id, held_out, score, predicted) of rows with `_score`."""
    return scored.select("doc_id", in_test_fold().alias("held_out"), F.col("_score").alias("score"),
                         (F.col("_score") >= threshold).cast("int").alias("predicted"))
