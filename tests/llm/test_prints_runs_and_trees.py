"""SimHash groups, periodic runs and conversation trees against brute-force versions."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from revcycle.llm import conversation_tree, periodic_runs, simhash

DOCS = "doc_id long, text string, runs string, `Fingerprint` int, a int"


def documents(spark, rows):
    """(doc_id, text) with extra columns whose names clash with results."""
    return spark.createDataFrame([(i, t, "x", 7, 1) for i, t in rows], DOCS)


# Made up for the test: missing, empty, blank, repeated and very long texts, and a missing id.
ODD = [(1, None), (2, ""), (3, " \t\n"), (4, "One"), (4, "one"), (5, "ÄPFEL und äpfel"), (6, "word " * 60_000),
       (7, "a b c d e f g " * 9), (None, "a b c d e f g " * 9), (None, None)]


def words(text):
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode())


def plain_fingerprint(text):
    found = words(text and text.encode().lower().decode())
    shingles = [b" ".join(found[k:k + 4]) for k in range(max(1, len(found) - 3))] if found else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def edited_texts(rng, count):
    """Made-up texts, most of them copies of earlier ones with a word or two changed."""
    texts = []
    for _ in range(count):
        if texts and rng.random() < 0.7:
            text = rng.choice(texts).split()
            for _ in range(rng.randrange(3)):
                text[rng.randrange(len(text))] = f"new{rng.randrange(99)}"
        else:
            text = [f"w{rng.randrange(500)}" for _ in range(rng.randrange(1, 200))]
        texts.append(" ".join(text))
    return texts


@pytest.mark.parametrize("radius", [0, 4, 9])
def test_simhash_groups_match_all_pairs(spark, radius):
    rows = list(enumerate(edited_texts(random.Random(radius), 150), start=100)) + ODD[:-2]
    prints = [plain_fingerprint(text) for _, text in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= radius and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    first = {g: min(doc for (doc, _), h in zip(rows, group) if h == g) for g in group}
    want = sorted((doc, f"{p:016x}", first[g]) for (doc, _), p, g in zip(rows, prints, group))
    found = simhash.simhash_groups(documents(spark, rows), radius=radius)
    assert sorted(map(tuple, found.collect())) == want


def test_rows_without_an_id_are_grouped_too(spark):
    found = {(r.doc_id, r.component_id) for r in simhash.simhash_groups(documents(spark, ODD)).collect()}
    assert {(1, 1), (2, 1), (3, 1), (None, 1), (None, 7)} <= found
    assert simhash.simhash_groups(documents(spark, [])).count() == 0


def test_large_groups_are_compared_in_tiles(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 20)
    monkeypatch.setattr(simhash, "WIDE_TILE", 40)
    rng = random.Random(1)
    # Few bits vary, so that hundreds of fingerprints agree on most blocks.
    values = sorted({sum(1 << b for b in rng.sample(range(24), rng.randrange(12))) for _ in range(400)})
    frame = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    links = [(r.a, r.b) for r in simhash.fingerprint_links(frame, 3, len(values)).collect()]
    assert all((a ^ b).bit_count() > 0 for a, b in links)

    def groups(pairs):
        label = {v: v for v in values}
        for a, b in pairs:
            if label[a] != label[b]:
                old, new = label[a], label[b]
                label = {v: new if g == old else g for v, g in label.items()}
        members = defaultdict(set)
        for v, g in label.items():
            members[g].add(v)
        return sorted(map(sorted, members.values()))
    near = [(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 3]
    assert groups(links) == groups(near)


def test_masks_leave_room_for_every_difference():
    for rows in (10, 10**7, 10**12):
        masks = [m % (1 << 64) for m in simhash.block_masks(4, rows)]
        for bits in ([0, 1, 2, 3], [0, 20, 40, 63], [12, 13, 25, 26]):
            assert any(all(not m >> b & 1 for b in bits) for m in masks)
    assert min(m.bit_count() for m in masks) > 20


def plain_runs(text, shortest=12):
    w, best = [x.decode() for x in words(text)], {}
    for period in range(1, len(w) // 2 + 1):
        i = 0
        while i + period < len(w):
            start = i
            while i + period < len(w) and w[i] == w[i + period]:
                i += 1
            if i > start and i + period - start >= max(shortest, 2 * period):
                best.setdefault((start, i + period), period)
            i += 1
    runs = sorted(((s, e - s, p) for (s, e), p in best.items()), key=lambda r: (r[0], r[2]))
    dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
    return runs, " ".join(x for i, x in enumerate(w) if i not in dropped)


def repetitive_text(rng):
    """A made-up text of short phrases, each repeated a few times and cut off anywhere."""
    found = []
    for _ in range(rng.randrange(8)):
        phrase = [f"w{rng.randrange(rng.choice([1, 2, 3, 50]))}" for _ in range(rng.choice([1, 2, 3, 5, 9]))]
        found += (phrase * rng.randrange(1, 9))[:rng.randrange(1, 60)]
    return rng.choice([" ", "  ", "\t\n"]).join(found)


@pytest.mark.parametrize("shortest", [5, 12, 13])
def test_periodic_runs_match_a_search_of_every_period(spark, shortest):
    rng = random.Random(shortest)
    rows = [(i, repetitive_text(rng)) for i in range(10, 400)] + [r for r in ODD if r[0] != 6]
    found = periodic_runs.periodic_runs(documents(spark, rows), shortest).collect()
    want = [(doc, *plain_runs(text, shortest)) for doc, text in rows]
    key = lambda row: (str(row[0]), row[2])
    assert sorted([(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in found], key=key) == sorted(want, key=key)


def test_long_runs_and_their_digests(spark):
    rows = [(6, "word " * 60_000), (8, " ".join(map(str, [*range(9000)] * 5))), (9, None)]
    found = periodic_runs.periodic_runs(documents(spark, rows))
    by_id = {r.doc_id: r for r in periodic_runs.run_digests(found).collect()}
    assert by_id[6][1:6] == (1, 0, 60_000, 1, 60_000_000) and by_id[8][1:6] == (1, 0, 45_000, 9000, 5000)
    assert by_id[6].runs_sha256 == hashlib.sha256(b"0,60000,1\n").hexdigest()
    assert by_id[6].collapsed_sha256 == hashlib.sha256(b"word").hexdigest()
    assert by_id[9][1:6] == (0, None, None, None, None) and by_id[9].runs_sha256 == hashlib.sha256(b"").hexdigest()
    assert periodic_runs.periodic_runs(documents(spark, [])).count() == 0


TURNS = "conv_id long, turn long, role string, text string, node int, depth string"


def plain_tree(talks):
    """Nodes of the tree of `talks`, a dictionary of turn lists."""
    members = defaultdict(list)
    for conv, turns in talks.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        children[node[:-1]] += len(node) > 0
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            saved[node[:depth]] += (len(convs) - 1) * len(words(node[-1][1])) if node else 0
            leaves[node[:depth]] += not children[node]
    return sorted((min(convs), len(node), min(members[node[:-1]]) if node else -1, len(convs), children[node],
                   leaves[node], saved[node],
                   hashlib.sha256(",".join(str(c) for c in sorted(convs) if len(talks[c]) == len(node)).encode()).hexdigest())
                  for node, convs in members.items())


def test_conversation_tree_matches_plain_prefixes(spark):
    rng = random.Random(4)
    # Made-up chats of few different turns, so that many begin alike or are equal.
    talks = {c: [(rng.choice(["user", "bot"]), rng.choice(["", "hi", "a b  c"])) for _ in range(rng.choice([0, 1, 2, 2, 5]))]
             for c in range(1, 200)}
    talks[500] = [("user", "long talk")] * 300
    rows = [(c, n if n else None, role, text or None, 0, "x")
            for c, turns in talks.items() for n, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    rows.append((None, 1, "user", "nobody's turn", 0, "x"))
    everyone = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    found = conversation_tree.tree_report(spark.createDataFrame(rows, TURNS), everyone)
    assert sorted(tuple(-1 if v is None else v for v in r) for r in found.collect()) == plain_tree(talks)


def test_repeated_turn_numbers_and_empty_tables(spark):
    rows = [(1, 1, None, "b", 0, ""), (1, 1, None, "a", 0, ""), (2, 1, "", "a", 0, ""), (2, 1, None, "b", 0, "")]
    nodes, ends = conversation_tree.conversation_tree(spark.createDataFrame(rows, TURNS))
    assert sorted((r.depth, r.n_convs, r.n_leaves) for r in nodes.collect()) == [(0, 2, 1), (1, 2, 1), (2, 2, 1)]
    assert ends.select("node").distinct().count() == 1 and ends.count() == 2
    assert conversation_tree.tree_report(spark.createDataFrame([], TURNS)).count() == 0
