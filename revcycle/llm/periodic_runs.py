"""Periodic runs of words, such as a paragraph pasted five times in a row.

A run is a stretch of words that repeats itself with a period q for at least twice
that period, and that no neighbouring word extends.  The words of the texts are
compressed to a grammar (Re-Pair: pairs that occur most often become one symbol,
round after round).  Every run crosses the middle of some symbol, so the runs
across each symbol's middle are computed once, moved to every place where the
symbol occurs, and merged there.

Rows are independent: Spark deals them out, and nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revcycle.llm.hashing import mix, shingle_hashes, text_blocks


class _Matches:
    """How far the words agree from two places on, forwards or backwards.

    For widths 1, 2, 4 ... equal sequences of words have equal numbers, so lengths
    are found by halving, without comparing word by word.  Sequences that leave
    their text are equal to nothing.
    """

    def __init__(self, words: np.ndarray, ends: np.ndarray) -> None:
        n, width = len(words), 1
        self.levels = [(1, np.append(words, -1 - n))]
        while True:
            ranks = self.levels[-1][1]
            at = np.flatnonzero(np.arange(n) + 2 * width <= ends)
            values, same, counts = np.unique(ranks[at] * (n + 1) + ranks[at + width],
                                             return_inverse=True, return_counts=True)
            if not len(values) or counts.max() < 2:
                return
            longer = -1 - np.arange(n + 1)
            longer[at] = same
            width *= 2
            self.levels.append((width, longer))

    def ahead(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Agreeing words from i and j (i < j) on."""
        length = np.zeros(len(i), dtype=np.int64)
        for width, ranks in reversed(self.levels):
            length += width * (ranks[i + length] == ranks[np.minimum(j + length, len(ranks) - 1)])
        return length

    def before(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Agreeing words that end just before i and j (i < j)."""
        length = np.zeros(len(i), dtype=np.int64)
        for width, ranks in reversed(self.levels):
            start = i - length - width
            length += width * ((start >= 0) & (ranks[start] == ranks[j - length - width]))
        return length


def _next_pairs(symbols: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the next pairs to replace start, and a number for each pair.

    Pairs that occur twice or more are replaced where no neighbouring pair is more
    frequent.  Once none is left, neighbours are joined two by two.
    """
    inside = text[1:] == text[:-1]
    codes = np.where(inside, symbols[:-1] * (symbols.max() + 1) + symbols[1:], -1)
    values, pair, counts = np.unique(codes, return_inverse=True, return_counts=True)
    counts[pair[~inside]] = 0
    places = np.arange(len(pair))
    if counts.max() < 2:
        first = np.maximum.accumulate(np.where(np.append(True, ~inside[:-1]), places, 0))
        chosen = inside & ((places - first) % 2 == 0)
    else:
        # Ties go by a hash: in the order of the texts, one pair at a time would win.
        order = np.argsort(np.lexsort((mix(values), counts)))[pair]
        fresh = np.append(True, pair[1:] != pair[:-1])
        first = np.maximum.accumulate(np.where(fresh, places, 0))
        padded = np.concatenate([[-1], order, [-1]])
        chosen = ((counts[pair] > 1) & (order >= padded[:-2]) & (order >= padded[2:])
                  & ((places - first) % 2 == 0))
    at = np.flatnonzero(chosen)
    return at, pair[at]


def _smallest_periods(owner: np.ndarray, start: np.ndarray, end: np.ndarray, period: np.ndarray
                      ) -> tuple[np.ndarray, ...]:
    """One row for each stretch (owner, start, end), with its smallest period."""
    order = np.lexsort((period, end, start, owner))
    owner, start, end, period = owner[order], start[order], end[order], period[order]
    new = np.ones(len(owner), dtype=bool)
    new[1:] = (owner[1:] != owner[:-1]) | (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    return owner[new], start[new], end[new], period[new]


class _Runs:
    """Runs of the texts whose words are given one text after the other."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, shortest: int) -> None:
        self.words, self.shortest = words, shortest
        self.text = np.repeat(np.arange(len(counts)), counts)
        self.begin, self.end = (np.cumsum(counts) - counts)[self.text], np.cumsum(counts)[self.text]
        self.match = _Matches(words, self.end)

    def across(self, low: np.ndarray, middle: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
        """Runs inside each stretch low..high that touch its middle, as (stretch, start, end, period).

        A run of period q across the middle holds q words on one side of it, which
        agree with the words q places on.
        """
        owner = np.repeat(np.arange(len(low)), high - low)
        place = np.arange(len(owner)) - np.searchsorted(owner, owner) + low[owner]
        i, j = np.minimum(place, middle[owner]), np.maximum(place, middle[owner])
        # A run this long has two equal words in a row before or after both places.
        two = self.match.levels[1][1]
        likely = (i < j) & ((two[i] == two[j]) | ((i > 1) & (two[i - 2] == two[j - 2])))
        i, j, owner = i[likely], j[likely], owner[likely]
        after = np.minimum(self.match.ahead(i, j), high[owner] - j)
        before = np.minimum(self.match.before(i, j), i - low[owner])
        runs = (before + after >= j - i) & (before + after + j - i >= self.shortest)
        return _smallest_periods(owner[runs], (i - before)[runs], (j + after)[runs], (j - i)[runs])

    def unextended(self, start: np.ndarray, end: np.ndarray, period: np.ndarray) -> np.ndarray:
        """Whether no neighbouring word goes on with the period."""
        n = len(self.words)
        before = (start > self.begin[start]) & (self.words[start - 1] == self.words[start - 1 + period])
        after = (end < self.end[start]) & (self.words[np.minimum(end, n - 1)] == self.words[end - period])
        return ~before & ~after

    def all(self) -> tuple[np.ndarray, ...]:
        """(start, end, period) of every run, by start, then end."""
        found = [(np.zeros(0, dtype=np.int64),) * 3]
        symbols, text = self.words, self.text
        begins, ends = np.arange(len(symbols)), np.arange(len(symbols)) + 1
        while len(self.match.levels) > 1 and (text[1:] == text[:-1]).any():
            at, kind = _next_pairs(symbols, text)
            order = np.argsort(kind, kind="stable")
            at, kind = at[order], kind[order]
            first = np.flatnonzero(np.append(True, kind[1:] != kind[:-1]))
            times = np.diff(np.append(first, len(kind)))
            # Runs of each new symbol, where it occurs first ...
            sample, long = at[first], (ends[at[first] + 1] - begins[at[first]]) >= self.shortest
            known = np.flatnonzero(long)
            sample = sample[long]
            owner, start, end, period = self.across(begins[sample], ends[sample], ends[sample + 1])
            # ... and moved to all places where it occurs.
            copies = times[known[owner]]
            run = np.repeat(np.arange(len(owner)), copies)
            turn = np.arange(len(run)) - np.repeat(np.cumsum(copies) - copies, copies)
            moved = begins[at[first[known[owner[run]]] + turn]] - begins[sample[owner[run]]]
            runs = start[run] + moved, end[run] + moved, period[run]
            # Parts of longer runs are left out: a larger symbol has the whole of them.
            whole = self.unextended(*runs)
            found.append(tuple(x[whole] for x in runs))

            symbols = symbols.copy()
            symbols[at] = symbols.max() + 1 + kind
            ends[at] = ends[at + 1]
            rest = np.ones(len(symbols), dtype=bool)
            rest[at + 1] = False
            symbols = np.unique(symbols[rest], return_inverse=True)[1]
            text, begins, ends = text[rest], begins[rest], ends[rest]
        merged = [np.concatenate(part) for part in zip(*found)]
        return _smallest_periods(np.zeros(len(merged[0]), dtype=np.int64), *merged)[1:]


def _with_repeats(words: np.ndarray, counts: np.ndarray, width: int) -> np.ndarray:
    """Texts in which `width` words in a row occur twice, as a mask (and rarely another text)."""
    hashes, per_text = shingle_hashes(words.astype(np.uint64), counts, width)
    text = np.repeat(np.arange(len(counts)), per_text)
    hashes = mix(hashes + mix(text + 1))
    order = np.argsort(hashes)
    again = order[1:][hashes[order[1:]] == hashes[order[:-1]]]
    return np.isin(np.arange(len(counts)), text[again])


def text_runs(texts: pa.Array, shortest: int) -> tuple[pa.Array, pa.Array]:
    """The runs of each text as (start, length, period), and its words without the repeats."""
    split = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts.cast(pa.string()).fill_null("")))
    tokens, offsets = split.flatten(), np.asarray(split.offsets)
    real = np.asarray(pc.binary_length(tokens)) > 0          # a text without words splits into one empty word
    edges = np.append(0, np.cumsum(real))[offsets - offsets[0]]
    tokens, counts = tokens.filter(pa.array(real)), np.diff(edges)
    words = np.asarray(tokens.dictionary_encode().indices).astype(np.int64)

    # Half of a run or more repeats, so most texts are done here.
    some = _with_repeats(words, counts, -(-shortest // 2))
    inside = np.flatnonzero(np.repeat(some, counts))
    start, end, period = _Runs(words[inside], counts[some], shortest).all()
    start, end = inside[start], inside[end - 1] + 1
    order = np.lexsort((period, start))
    start, end, period = start[order], end[order], period[order]

    repeated = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(repeated, start + period, 1)
    np.add.at(repeated, end, -1)
    kept = np.cumsum(repeated)[:-1] == 0
    kept_edges = np.append(0, np.cumsum(kept))[edges]
    collapsed = pc.binary_join(pa.ListArray.from_arrays(pa.array(kept_edges, pa.int32()), tokens.filter(pa.array(kept))), " ")
    text = np.searchsorted(edges, start, side="right") - 1
    runs = pa.StructArray.from_arrays([pa.array(start - edges[text]), pa.array(end - start), pa.array(period)],
                                      ["start", "length", "period"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(start, edges), pa.int32()), runs), collapsed


def periodic_runs(docs: DataFrame, shortest: int = 12) -> DataFrame:
    """Find the periodic runs of at least `shortest` words (five or more) in every text.

    Returns one row per document: doc_id, `runs` as an array of (start, length,
    period) in words, by start and then period, and `collapsed`, the words joined by
    one blank without those that a run only repeats.  The case of letters counts.  A
    missing text has no runs and collapses to an empty one.  Other columns aren't read.
    """
    if shortest < 5:
        raise ValueError("runs shorter than five words aren't searched for")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column("doc_id"), batch.column("text")
            for first, last, _, _ in text_blocks(texts):
                runs, collapsed = text_runs(texts.slice(first, last - first), shortest)
                yield pa.RecordBatch.from_arrays([ids.slice(first, last - first), runs, collapsed],
                                                 ["doc_id", "runs", "collapsed"])
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {dict(docs.dtypes)['doc_id']}, runs array<struct<start: long, length: long, period: long>>,"
             " collapsed string")


def run_digests(found: DataFrame) -> DataFrame:
    """Sum up `periodic_runs` in one line per document, to compare two runs of the search.

    Gives the number of runs, the longest (ties: the first, then the smallest
    period), how often it repeats in thousandths, and checksums of the list of runs
    and of the collapsed text.  Without runs, the longest is null.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, F.lit("\n")).otherwise(F.lit("")))
    return found.withColumn("_longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("_longest.start")).alias("start"),
        F.col("_longest.length").alias("length"), (-F.col("_longest.period")).alias("period"),
        F.floor(F.expr("1000 * _longest.length div -_longest.period")).alias("exponent_milli"),
        F.sha2(F.encode(listed, "UTF-8"), 256).alias("runs_sha256"),
        F.sha2(F.encode("collapsed", "UTF-8"), 256).alias("collapsed_sha256"))
