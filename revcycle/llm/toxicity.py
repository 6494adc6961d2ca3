"""Toxicity scores from a linear classifier over naive Bayes scaled n-grams.

Each character n-gram counts as the logarithm of how much more often toxic
texts have it than clean ones, and a logistic classifier learns weights on top
(an NB-SVM).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revcycle.llm import linear

_LOWER = np.arange(1, 257, dtype=np.uint16)
_LOWER[65:91] += 32
_LOWER[9:14] = _LOWER[32]

FEATURES = linear.Features(_LOWER, lengths=(3, 4, 5))


def log_count_ratios(examples: linear.Examples, labels: np.ndarray, size: int) -> np.ndarray:
    """Log ratio of the smoothed shares of toxic and clean texts that have each n-gram."""
    toxic = np.repeat(labels == 1, np.diff(examples.ends, prepend=0))
    shares = []
    for slots, texts in ((examples.slots[toxic], (labels == 1).sum()), (examples.slots[~toxic], (labels == 0).sum())):
        shares.append((np.bincount(slots, minlength=size) + 1) / (texts + 2))
    return np.log(shares[0] / shares[1]).astype(np.float32)


def toxicity_scores(docs: DataFrame, labels: DataFrame, sample_rows: int = 4000,
                    threshold: float = 0.5) -> DataFrame:
    """Score every whole text for toxicity: (doc_id, held_out, score, predicted).

    Learns from at most `sample_rows` toxic and as many clean labelled texts,
    none of them held out.  Scores are chances of being toxic at the share of
    toxic texts among the labels.  Empty and missing texts get the score of a
    text without any n-gram.  With no labels, or labels of one kind only, every
    score is that kind's share, or one half.
    """
    known = labels.where(~linear.in_test_fold() & F.col("toxic").isin(0, 1)).select(
        F.col("doc_id").alias("_id"), F.col("toxic").alias("label"))
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    chosen = linear.sampled(known.where("label = 1"), sample_rows, "_id").unionAll(
        linear.sampled(known.where("label = 0"), sample_rows, "_id"))
    # At most 2 * sample_rows small rows are broadcast.
    texts = docs.select("doc_id", "text")
    sample = texts.join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).select("text", "label")

    def learn(examples: linear.Examples, truth: np.ndarray) -> tuple[np.ndarray, float]:
        if len(set(truth)) < 2:
            return np.zeros(1 << FEATURES.bits), 30.0 if truth[0] else -30.0
        ratios = log_count_ratios(examples, truth, 1 << FEATURES.bits)
        odds = np.log(counts[1] / counts[0])
        weight = np.where(truth == 1, counts[1] / (truth == 1).sum(), counts[0] / (truth == 0).sum())
        weight = weight / weight.mean()
        return linear.train(examples, ratios, lambda rows, scores: weight[rows] * (
            linear.sigmoid(scores) - truth[rows]), bias=odds)

    weights, bias = linear.fit(sample, FEATURES, learn)
    return linear.verdicts(linear.with_score(linear.with_margin(texts, FEATURES, weights), bias), threshold)
