"""Sharding, source mixing, exact deduplication and archives on small made-up tables."""

import hashlib
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from revcycle.llm import exact_dedup, mixing, sharding, warc
from revcycle.llm.storage import shared_folder

DOCS = "doc_id long, text string, lang string, source string, n_chars long, slot string, `Copy` int"


def documents(spark, rows):
    """(doc_id, text, source) with extra columns whose names clash with results."""
    return spark.createDataFrame([(i, t, "en", s, 0, "x", 9) for i, t, s in rows], DOCS)


# Made up for the test: missing, empty, repeated, differently cased and very long texts.
ODD = [(1, None, "a"), (2, "", "a"), (3, "Same Text", "a"), (4, "same text", None), (4, "same text", None),
       (5, "ÄPFEL", "b"), (6, "äpfel", "b"), (7, "word " * 60_000, "b"), (None, "no id", "b"), (None, None, None)]


def test_shards_are_gapless_stable_and_follow_weights(spark):
    rows = sharding.shard_manifest(documents(spark, [(i, f"t{i % 9}", "a") for i in range(100, 4100)] + ODD), 7).collect()
    assert len(rows) == 4000 + len(ODD)
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 7)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) == set(range(7))
    moved = sum(r.grown_shard == 7 for r in rows)
    assert 350 < moved < 660
    first = next(r for r in rows if r.doc_id == 5)
    assert (first.size, first.text_crc32) == (len("ÄPFEL".encode()) + 16, zlib.crc32("ÄPFEL".encode()))
    weighted = sharding.with_shard(spark.range(9000), "id", [1, 2]).groupBy("shard").count().collect()
    assert abs({r["shard"]: r["count"] for r in weighted}[1] - 6000) < 250
    assert sharding.shard_manifest(documents(spark, []), 7).count() == 0


def test_poisson_table_matches_the_distribution():
    for mean in (0.0, 0.3, 4.0, 2000.0):
        first, chances = mixing._poisson_table(mean)
        drawn = first + np.searchsorted(chances, np.random.default_rng(1).random(40_000), side="right")
        assert abs(drawn.mean() - mean) <= 4 * np.sqrt(mean / 40_000)
        assert abs(drawn.var() - mean) <= 0.05 * mean


def test_mix_reaches_target_weights(spark):
    rows = [(i, "x" * 50, "big") for i in range(9000)] + [(i, "y" * 50, "small") for i in range(9000, 10_000)]
    docs = documents(spark, rows)
    mixed = mixing.mix_sources(docs, weights={"big": 1, "small": 1}).select("doc_id", "source", "copy").collect()
    count = Counter(r.source for r in mixed)
    assert abs(count["big"] - 5000) < 300 and abs(count["small"] - 5000) < 300
    copies = defaultdict(list)
    for r in mixed:
        copies[r.doc_id].append(r.copy)
    assert all(sorted(c) == list(range(len(c))) for c in copies.values())
    ids = [r.doc_id for r in mixed]
    assert abs(np.corrcoef(ids, np.arange(len(ids)))[0, 1]) < 0.05
    assert {r.source for r in mixing.mix_sources(docs, weights={"small": 1}).select("source").collect()} == {"small"}


def test_mix_takes_odd_rows(spark):
    mixed = mixing.mix_sources(documents(spark, ODD), epochs=20)
    assert sorted(c.lower() for c in mixed.columns) == sorted(c.lower() for c in documents(spark, []).columns)
    assert {r.doc_id for r in mixed.collect()} == {r[0] for r in ODD}
    assert mixing.mix_sources(documents(spark, [])).count() == 0


def test_golomb_codes_are_read_back():
    rng = np.random.default_rng(3)
    for bits, count in ((44, 1), (44, 5000), (12, 3000), (3, 8)):
        values = np.unique(rng.integers(0, 1 << bits, count))
        coded = exact_dedup.golomb_encode(values, bits)
        assert np.array_equal(exact_dedup.golomb_decode(coded, len(values), bits), values)
    assert len(exact_dedup.golomb_encode(np.unique(rng.integers(0, 1 << 44, 5000)), 44)) < 5000 * 35 / 8


def lowered(text):
    return (text or "").encode().lower()


def test_equal_texts_are_found(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice(["Aa", "aA", f"text {rng.randrange(300)}", "HOT"]), "a") for i in range(10, 1500)] + ODD
    found = exact_dedup.exact_duplicates(documents(spark, rows).repartition(7)).collect()
    groups = defaultdict(list)
    for i, text, _ in rows:
        groups[lowered(text)].append(i)
    by_digest = {hashlib.sha256(t).hexdigest(): ids for t, ids in groups.items()}
    assert len(found) == len(rows)
    kept = Counter()
    for r in found:
        ids = by_digest[r.text_sha256]
        assert r.group_size == len(ids) and r.doc_id in ids
        assert r.keep_id == max((i for i in ids if i is not None), default=None)
        kept[r.text_sha256] += r.kept
        assert not r.kept or r.doc_id == r.keep_id
    assert set(kept.values()) == {1}
    assert exact_dedup.exact_duplicates(documents(spark, [])).count() == 0


@pytest.fixture(scope="module")
def archived(spark):
    long_page = "<p>" + "é" * 70_000 + "\r\n\r\nWARC/1.1\r\n\r\n</p>"
    pages = [(i, f"http://Host{i % 3}.example.org/p{i % 5}?q=1", html) for i, html in enumerate(
        ["short", "short", None, "", long_page, long_page, "x" * 99, "x" * 99, "y" * 100, "y" * 100, "y" * 100])]
    pages += [(20, None, "z" * 200), (None, "not a url\r\nX: 1", "z" * 200), (21, "http://host1.example.org/p1?q=1", "z")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").selectExpr(
        "*", "timestamp_seconds(1700000000 - page_id) as captured_at", "1 as offset").repartition(3)
    folder = shared_folder(spark, "test-archives")
    warc.write_archives(frame, folder)
    return pages, warc.capture_histories(warc.read_index(spark, folder)).collect()


def test_archives_are_read_back_whole(archived):
    pages, found = archived
    assert len(found) == len(pages)
    first = {}
    for i, _, html in sorted((p for p in pages if p[0] is not None), key=lambda p: p[0]):
        first.setdefault(html or "", i)
    html_of = {p[0]: (p[2] or "") for p in pages}
    for r in found:
        payload = html_of[r.page_id].encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        again = len(payload) >= 100 and first[html_of[r.page_id]] != r.page_id
        assert (r.record_type, r.refers_to) == (("revisit", first[html_of[r.page_id]]) if again else ("response", None))


def test_captures_come_in_order(archived):
    keys = [(r.url_key, r.captured_at or "") for r in archived[1]]
    assert keys == sorted(keys)
    assert "org,example,host1)/p1?q=1" in [k for k, _ in keys]


def test_loser_tree_merges_runs():
    rng = random.Random(2)
    for runs in ([], [[]], [[(1,)], [], [(0,), (2,)]], [sorted((rng.randrange(99),) for _ in range(n)) for n in (5, 0, 30, 1, 8)]):
        assert list(warc.LoserTree(runs)) == sorted(sum(runs, []))
