"""Text quality from positive and unlabelled examples.

Good text is known from trusted labels; bad text isn't needed.  The classifier
sees trusted texts and texts drawn from the whole corpus, and minimises the
non-negative unbiased risk: the corpus stands for both classes, and the share
that is good, the class prior, is subtracted with the help of the trusted
texts.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revcycle.llm import linear
from revcycle.llm.hashing import word_hashes
from revcycle.llm.storage import stored


def _shapes() -> np.ndarray:
    """Letters become their case, digits a digit; blanks and signs stay what they are."""
    shape = np.arange(1, 257, dtype=np.uint16)
    shape[48:58], shape[65:91], shape[97:123], shape[128:] = 300, 301, 302, 302
    return shape


def _repeats(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Slots for how many of a text's words repeat the word before: one per doubling reached."""
    words, counts = word_hashes(data, offsets)
    same = np.append(False, words[1:] == words[:-1])
    ends = np.cumsum(counts)
    total = np.append(0, np.cumsum(same))
    share = (total[ends] - total[ends - counts]) / np.maximum(counts, 1)
    return [np.arange(level) for level in np.clip(np.ceil(np.log2(share + 1e-9) + 8), 0, 8).astype(np.int64)]


def class_prior(trusted: np.ndarray, corpus: np.ndarray) -> float:
    """The share of good texts in the corpus, from scores that rank good texts high.

    Good texts score alike whether trusted or not.  About nine tenths of the trusted ones
    reach some score, and so does the same share of the corpus's good texts.
    """
    high = np.quantile(trusted, 0.1)
    return float(np.clip((corpus >= high).mean() / (trusted >= high).mean(), 0.01, 0.99))


FEATURES = linear.Features(_shapes(), lengths=(1, 2, 3, 4), bits=16, extra=_repeats)


# Texts are counted by margin in bins of this width, up to a margin of BINS / 2 bins.
BIN, BINS = 0.02, 10_000
# How far the estimated share of good texts may be off.
SLACK = 0.03


def _fitted(texts: DataFrame, trusted_ids: DataFrame, sample_rows: int) -> np.ndarray:
    """Weights of the classifier, from trusted texts and texts drawn from the corpus."""
    trusted = linear.sampled(trusted_ids, sample_rows, "doc_id")
    corpus = linear.sampled(texts.where(~linear.in_test_fold()).select("doc_id"), sample_rows, "doc_id")
    chosen = trusted.withColumn("label", F.lit(1)).unionAll(corpus.withColumn("label", F.lit(0)))
    # At most 2 * sample_rows small rows are broadcast.
    sample = texts.join(F.broadcast(chosen.withColumnRenamed("doc_id", "_id")),
                        F.col("doc_id") == F.col("_id")).select("text", "label")

    def learn(examples: linear.Examples, is_trusted: np.ndarray) -> tuple[np.ndarray, float]:
        share, size = is_trusted.mean(), np.ones(1 << FEATURES.bits, dtype=np.float32)
        if not 0 < share < 1:
            return 0 * size, 0.0

        # First tell trusted texts from the corpus, only to see how much of it is like them.
        weights, _ = linear.train(examples, size, lambda rows, scores: linear.sigmoid(scores) - is_trusted[rows],
                                  steps=150, batch_rows=1024, decay=1e-3)
        slots, owner = examples.batch(np.arange(len(examples)))
        scores = np.bincount(owner, weights[slots], len(examples))
        prior = class_prior(scores[is_trusted == 1], scores[is_trusted == 0])

        def gradient(rows: np.ndarray, scores: np.ndarray) -> np.ndarray:
            good = is_trusted[rows] == 1
            as_bad = np.logaddexp(0, scores)
            bad_risk = (as_bad[~good].sum() / (1 - share) - prior * as_bad[good].sum() / share) / len(rows)
            chance = linear.sigmoid(scores)
            if bad_risk < 0:  # an impossible risk comes from overfitting: step back instead
                return -np.where(good, -prior * chance / share, chance / (1 - share))
            return np.where(good, prior * (chance - 1) / share - prior * chance / share, chance / (1 - share))

        return linear.train(examples, size, gradient, steps=440, batch_rows=1024, decay=1e-3)

    return linear.fit(sample, FEATURES, learn)[0]


def boundary(counts: np.ndarray, good_share: float) -> float:
    """The bin between bad and good texts, given how many texts each bin of margins has.

    It lies in the middle of the emptiest stretch near the quantile that the share of
    good texts names, as that share is an estimate.
    """
    below = np.cumsum(counts) / max(1, counts.sum())
    near = np.flatnonzero((below >= 1 - good_share - SLACK) & (np.append(0, below[:-1]) <= 1 - good_share + SLACK))
    if not len(near):
        return len(counts) / 2
    fewest = near[counts[near] == counts[near].min()]
    stretches = np.split(fewest, np.flatnonzero(np.diff(fewest) > 1) + 1)
    longest = max(stretches, key=len)
    return (longest[0] + longest[-1] + 1) / 2


def _scored(docs: DataFrame, labels: DataFrame, sample_rows: int) -> DataFrame:
    """The documents with `_score`; prior and boundary come from all that may be learned from."""
    trusted = labels.where(~linear.in_test_fold() & (F.col("quality") == 1)).select("doc_id")
    weights = _fitted(docs.select("doc_id", "text"), trusted, sample_rows)
    scored = stored(linear.with_margin(docs, FEATURES, weights), "quality-margins")
    place = F.least(F.greatest(F.floor(F.col("_margin") / BIN) + BINS // 2, F.lit(0)), F.lit(BINS - 1)).cast("int")
    bins = scored.where(~linear.in_test_fold()).select("doc_id", place.alias("bin"))
    known = trusted.select(F.col("doc_id").alias("_id")).distinct()
    # At most two counts per bin reach the driver.
    found = (bins.join(known, F.col("doc_id") == F.col("_id"), "left")
             .groupBy("bin").agg(F.count(F.lit(1)).alias("all"), F.count("_id").alias("trusted")).collect())
    counts = np.zeros((2, BINS), dtype=np.int64)
    for row in found:
        counts[:, row["bin"]] = row["all"], row["trusted"]
    if not counts[1].any():
        return linear.with_score(scored.withColumn("_margin", F.lit(0.0)), 0.0)
    places = np.arange(BINS)
    good = class_prior(np.repeat(places, _thousandths(counts[1])), np.repeat(places, _thousandths(counts[0])))
    return linear.with_score(scored, (BINS / 2 - boundary(counts[0], good)) * BIN)


def _thousandths(counts: np.ndarray, parts: int = 100_000) -> np.ndarray:
    """Counts scaled down to about `parts` in all, keeping their running shares."""
    upto = np.cumsum(counts)
    return np.diff(upto * min(parts, upto[-1]) // upto[-1], prepend=0)


def quality_scores(docs: DataFrame, labels: DataFrame, sample_rows: int = 6000,
                   threshold: float = 0.3) -> DataFrame:
    """Score every whole text for quality: (doc_id, held_out, score, predicted).

    The weights are fitted on at most `sample_rows` trusted good texts and as many
    texts drawn from the corpus, none of them held out.  Bad labels aren't used.  How
    much of the corpus is good, and so which score is one half, follows from the
    scores of all documents that aren't held out.  A score is the chance that a text
    is good.  Empty and missing texts get the score of a text without features.
    Without trusted texts every score is one half.
    """
    return linear.verdicts(_scored(docs.select("doc_id", "text"), labels, sample_rows), threshold)


def keep_good(docs: DataFrame, labels: DataFrame, sample_rows: int = 6000, threshold: float = 0.3) -> DataFrame:
    """The documents that `quality_scores` takes for good text, with all their columns."""
    return _scored(docs, labels, sample_rows).where(F.col("_score") >= threshold).drop("_score")
