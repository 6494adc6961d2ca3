"""Shingle joins, benchmark leaks, repeated passages, the language model and the classifiers.

All texts are made up for the tests.  Each operator is compared with a direct
computation over the same rows.
"""

import hashlib
import math
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from revcycle.llm import (bitmaps, decontamination, language_model, near_duplicates, quality, repeated_spans,
                          toxicity)
from revcycle.session import ensure_checkpoint_dir

DOCS = "doc_id long, text string, label string, score double, `key` int, word string"
WORDS = [a + b for a in "ba de ki lo mu na pe ri".split() for b in "s t n lo ra mi dor".split()]


def documents(spark, rows):
    """(doc_id, text) with extra columns whose names clash with those used inside."""
    return spark.createDataFrame([(i, t, "a", 0.5, 1, "x") for i, t in rows], DOCS).repartition(5)


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    found = [(i, prose(rng, rng.randrange(1, 120))) for i in range(100, 240)]
    long_text = prose(rng, 150)
    for i in range(240, 300):  # edited copies of one text, some of them linked only through it
        words = long_text.split()
        for _ in range(rng.randrange(0, 5)):
            words[rng.randrange(len(words))] = "edited" + str(rng.randrange(99))
        found.append((i, " ".join(words).upper() if i % 7 == 0 else "\t".join(words)))
    found += [(300, None), (301, ""), (302, " \n"), (303, "one two"), (304, "One  TWO"), (305, "a" * 900),
              (306, "ab" * 300), (307, found[3][1]), (308, prose(rng, 30_000)), (309, "é" * 150)]
    return found


def words_of(text):
    return (text or "").encode().lower().split()


def shingles(text):
    words = words_of(text)
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_groups_match_all_pairs(spark, rows):
    sets = {i: shingles(t) for i, t in rows}
    label = {i: i for i in sets}

    def top(i):
        while label[i] != i:
            i = label[i]
        return i
    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and b and 100 * len(a & b) >= 80 * len(a | b) and top(i) != top(j):
                label[max(top(i), top(j))] = min(top(i), top(j))
    found = near_duplicates.near_duplicate_groups(documents(spark, rows)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), top(i)) for i, s in sets.items()}
    assert len(found) == len(rows)


def test_near_duplicates_take_odd_tables(spark, rows):
    assert near_duplicates.near_duplicate_groups(documents(spark, [])).count() == 0
    odd = documents(spark, [(None, "no id at all here"), (1, "same words in both rows"), (1, "same words in both rows")])
    kept = near_duplicates.drop_near_duplicates(odd)
    assert kept.columns == odd.columns and {r.doc_id for r in kept.collect()} == {None, 1}


def test_leaks_are_found_and_clean_texts_left_alone(spark, rows):
    rng = random.Random(8)
    items = [(k, prose(rng, n)) for k, n in enumerate((3, 5, 20, 21, 40, 57))] + [(90, None), (91, " ")]
    edited = items[5][1].split()
    edited[0] = "other"
    docs = rows + [(1000 + k, f"{prose(rng, 30)} {text.upper()} {prose(rng, 9)}") for k, text in items[:6]]
    docs += [(2000, " ".join(edited)), (2001, items[4][1] + " " + items[4][1]), (2002, " ".join(items[4][1].split()[:20]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in decontamination.benchmark_leaks(documents(spark, docs), benchmark).collect()}
    flat = {i: " " + b" ".join(words_of(t)).decode() + " " for i, t in docs}
    verbatim = {(i, k) for i, t in flat.items() for k, item in items[:6] if f" {item} " in t}
    assert verbatim | {(2000, 5)} == set(found)
    assert found[1004, 4].similarity == 1 and found[1004, 4].first_word == 30 and found[2000, 5].similarity < 1
    clean = decontamination.drop_leaks(documents(spark, docs), benchmark)
    assert {r.doc_id for r in clean.collect()} == set(flat) - {i for i, _ in found}
    assert decontamination.benchmark_leaks(documents(spark, []), benchmark).count() == 0
    assert decontamination.benchmark_leaks(documents(spark, docs), benchmark.limit(0)).count() == 0


def test_items_without_an_id_are_found(spark):
    rng = random.Random(3)
    items = [(None, prose(rng, 30)), (None, prose(rng, 30)), (7, prose(rng, 30)), (7, prose(rng, 12))]
    docs = [(k, f"{prose(rng, 20)} {text} {prose(rng, 20)}") for k, (_, text) in enumerate(items)] + [(9, prose(rng, 90))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.benchmark_leaks(documents(spark, docs), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.similarity) for r in found} == {(0, None, 1), (1, None, 1), (2, 7, 1), (3, 7, 1)}
    assert [r.doc_id for r in decontamination.drop_leaks(documents(spark, docs), benchmark).collect()] == [9]


def test_edited_items_are_found_as_by_direct_comparison(spark):
    rng = random.Random(12)
    item = prose(rng, 120).split()
    docs, similar = [], set()
    for i in range(400):
        text = list(item)
        for _ in range(rng.randrange(1, 5)):
            text[rng.randrange(len(text))] = f"edit{rng.randrange(99)}"
        docs.append((i, " ".join(text)))
        a, b = ({tuple(t[k:k + 5]) for k in range(len(t) - 4)} for t in (text, item))
        if len(a & b) / len(a | b) >= 0.8:
            similar.add(i)
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = {r.doc_id for r in decontamination.benchmark_leaks(documents(spark, docs), benchmark).collect()}
    assert 100 < len(similar) < 400 and found <= similar and len(found) >= 0.99 * len(similar)


def test_rows_that_repeat_an_id_make_one_link(spark):
    rng = random.Random(6)
    text = prose(rng, 80)
    near = text.rsplit(" ", 1)[0] + " changed"
    rows = documents(spark, [(5, text), (5, near)] * 300)
    sets = near_duplicates.stored(near_duplicates.shingle_sets(rows, 5), "test-sets")
    a, b = sorted(r.set_id for r in sets.select("set_id").distinct().collect())
    pairs = spark.createDataFrame([(a, b)], "a long, b long")
    assert near_duplicates._verified(rows, sets, pairs, 5, 80).count() == 1
    assert {r.component_id for r in near_duplicates.near_duplicate_groups(rows).collect()} == {5}


def edited_copies():
    """Copies of a passage that differ in a letter here and there, equal rows, and texts that repeat themselves."""
    rng = random.Random(12)
    passage, made = prose(rng, 150), []
    for i in range(60):
        text = list(passage[rng.randrange(200):len(passage) - rng.randrange(200)])
        for _ in range(rng.randrange(4)):
            text[rng.randrange(len(text))] = rng.choice("xyzé")
        made.append((i, prose(rng, rng.randrange(30)) + " " * rng.randrange(2) + "".join(text) + prose(rng, rng.randrange(30))))
    made += [(100, "ab" * 180), (101, "abc" * 67), (102, "a" * 200), (103, "a" * 199), (104, passage[:200])]
    return made + [(200, prose(rng, 60))] * 3 + made[:1]


@pytest.mark.parametrize("edited", [False, True])
def test_repeated_spans_match_direct_search(spark, rows, edited):
    rows = edited_copies() if edited else rows
    texts = {i: (t or "").encode() for i, t in rows}
    seen = Counter(t[k:k + 200] for i, _ in rows for t in [texts[i]] for k in range(len(t) - 199))
    found = repeated_spans.cut_repeats(documents(spark, rows)).collect()
    assert len(found) == len(rows)
    for r in found:
        text = texts[r.doc_id]
        gone = np.zeros(len(text) + 2, dtype=bool)
        for k in range(len(text) - 199):
            if seen[text[k:k + 200]] > 1:
                gone[k + 1:k + 201] = True
        kept = bytes(b for b, g in zip(text, gone[1:]) if not g)
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(text), gone.sum(), (np.diff(gone.astype(int)) == 1).sum())
        assert r.kept == kept and r.kept_sha256 == hashlib.sha256(kept).hexdigest()
    assert repeated_spans.cut_repeats(documents(spark, [])).count() == 0


def test_no_task_gathers_the_surroundings_of_a_passage(spark, monkeypatch):
    rng = random.Random(9)
    passage = prose(rng, 60)
    rows = [(i, f"{prose(rng, 40)} {passage} {prose(rng, 40)}") for i in range(400)]
    frame, most = type(spark.range(0)), []
    original = frame.mapInArrow

    def counted(self, *args, **more):
        if {"string", "binary"} & {kind for _, kind in self.dtypes}:  # only frames that carry text
            most.append(max(r["count"] for r in self.groupBy(F.spark_partition_id()).count().collect()))
        return original(self, *args, **more)
    monkeypatch.setattr(frame, "mapInArrow", counted)
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merging)
    spark.conf.set(merging, "false")
    try:
        found = repeated_spans.cut_repeats(documents(spark, rows))
        assert found.where(F.col("n_removed") < len(passage)).count() == 0
    finally:
        spark.conf.set(merging, before)
    assert max(most) < 200


def held(i):
    return zlib.crc32(str(i).encode()) % 7 == 2


def test_language_model_counts_and_beats_word_frequencies(spark, rows):
    out = F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 7 == 2
    found = language_model.language_model_scores(documents(spark, rows), out).collect()
    tokens = {i: words_of(t) + ["end"] for i, t in rows}
    known = Counter(w for i, t in tokens.items() if not held(i) for w in t)
    total = sum(known.values())
    assert len(found) == len(rows)
    for r in found:
        text = tokens[r.doc_id]
        base = sum(math.log10((known[w] + 1) / (total + len(known) + 1)) for w in text)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            held(r.doc_id), len(text), sum(w in known for w in text), total)
        assert r.base_score == pytest.approx(base) and r.score < 0
    assert sum(r.score for r in found if r.held_out) > sum(r.base_score for r in found if r.held_out)
    assert language_model.language_model_scores(documents(spark, []), out).count() == 0


def test_language_model_learns_what_follows_each_word(spark):
    rng = random.Random(5)
    follower = dict(zip(WORDS, WORDS[1:] + WORDS[:1]))  # 56 words, each followed by one other word
    rows = [(i, " ".join(f"{w} {follower[w]}" for w in rng.choices(WORDS[::2], k=40))) for i in range(150)]
    first = {w: follower[w] for w in WORDS[::2]}
    rows += [(900, " ".join(f"{w} {first[w]}" for w in WORDS[::2])),
             (901, " ".join(f"{w} {first[v]}" for w, v in zip(WORDS[::2], WORDS[2::2] + WORDS[:1]))),
             (900, " ".join(f"{w} {first[w]}" for w in WORDS[::2]))]
    found = language_model.language_model_scores(documents(spark, rows), F.col("doc_id") >= 900)
    scores = {r.doc_id: r for r in found.where("held_out").collect()}
    assert found.count() == len(rows) and scores[900].n_tokens == scores[901].n_tokens == 57
    assert scores[900].base_score == pytest.approx(scores[901].base_score)
    # In the first text every second word is all but certain; in the other none of them follows its context.
    assert scores[900].score > scores[901].score + 28 and scores[900].perplexity < 8


def test_language_model_scores_do_not_depend_on_the_partitioning(spark, rows):
    setting, found = "spark.sql.shuffle.partitions", []
    before = spark.conf.get(setting)
    try:
        for partitions in (3, 7):
            spark.conf.set(setting, str(partitions))
            docs = documents(spark, rows).repartition(partitions)
            found.append({r.doc_id: r.score for r in language_model.language_model_scores(docs, F.col("doc_id") % 5 == 0).collect()})
    finally:
        spark.conf.set(setting, before)
    assert found[0] == pytest.approx(found[1])


def test_language_model_leaves_only_its_scores_on_disk(spark, rows):
    folder = Path(ensure_checkpoint_dir(spark).removeprefix("file:"))
    before = set(folder.iterdir())
    found = language_model.language_model_scores(documents(spark, rows), F.col("doc_id") % 5 == 0)
    left = {path.name.rsplit("-", 1)[0] for path in set(folder.iterdir()) - before}
    assert left == {"scores"} and found.count() == len(rows)


def test_word_chances_add_up_to_one():
    totals = language_model.Totals(40, 25)
    shared, tables = np.bincount(np.arange(40) % 20), np.append(np.full(15, 1), np.full(5, 2))
    seen = language_model.parent_chance(shared, tables, totals, 20).sum()
    assert seen + language_model.parent_chance(0, 0, totals, 20) == pytest.approx(1)


def labelled(spark, n=1500):
    rng = random.Random(6)
    rows, labels = [], []
    for i in range(n):
        text, bad, toxic = prose(rng, rng.randrange(15, 80)), rng.random() < 0.25, rng.random() < 0.2
        if toxic:
            text += " you pathetic clown"
        if bad:
            text = " ".join(w + "&&&" for w in text.split()) if i % 2 else " ".join(w + " " + w for w in text.split())
        rows.append((i, text))
        labels.append((i, int(not bad), int(toxic)))
    return rows, labels


def test_classifiers_on_held_out_texts(spark):
    rows, labels = labelled(spark)
    rows += [(9001, None), (9002, ""), (None, "no id")]
    docs = documents(spark, rows)
    marks = spark.createDataFrame(labels[:1200] + [(9001, None, None)], "doc_id long, quality int, toxic int")
    for found, column in ((quality.quality_scores(docs, marks), 1), (toxicity.toxicity_scores(docs, marks), 2)):
        scored = {r.doc_id: r for r in found.collect()}
        assert len(scored) == len(rows) and all(0 <= r.score <= 1 for r in scored.values())
        test = [(scored[x[0]].predicted, x[column]) for x in labels if zlib.crc32(str(x[0]).encode()) % 5 == 0]
        assert np.mean([p == y for p, y in test]) > 0.97
        assert all(scored[x[0]].held_out == (zlib.crc32(str(x[0]).encode()) % 5 == 0) for x in labels)
    kept = quality.keep_good(docs, marks)
    assert kept.columns == docs.columns


def test_classifiers_without_labels(spark):
    docs, none = documents(spark, [(1, "a b c"), (2, None)]), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert {r.score for r in quality.quality_scores(docs, none).collect()} == {0.5}
    assert {r.score for r in toxicity.toxicity_scores(docs, none).collect()} == {0.5}
    assert toxicity.toxicity_scores(documents(spark, []), none).count() == 0


def test_bitmap_holds_its_members(spark):
    keys = spark.range(0, 5000, 7).withColumnRenamed("id", "member")
    found = {r.id for r in bitmaps.likely_members(spark.range(5000), "id", keys).collect()}
    assert set(range(0, 5000, 7)) <= found and len(found) < 800
