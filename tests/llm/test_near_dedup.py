"""Near-duplicate groups against all-pairs comparison, and the sketch's own properties."""

from __future__ import annotations

import random

import numpy as np
import pytest

from liftlens.llm import near_dedup
from liftlens.llm.components import connected_components


def brute_force(rows, size, percent):
    sets = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        n = min(size, len(words))
        sets[doc_id] = {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if words else set()
    head = {d: d for d in sets}

    def root(d):
        while head[d] != d:
            d = head[d]
        return d

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                head[y] = x
    return {(d, len(sets[d]), root(d), root(d) == d) for d in ids}


def edited(rng, words, changes):
    out = list(words)
    for _ in range(changes):
        out[rng.randrange(len(out))] = f"new{rng.randrange(10 ** 6)}"
    return " ".join(out)


@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80)])
def test_groups_equal_brute_force(spark, monkeypatch, size, percent):
    monkeypatch.setattr(near_dedup, "BLOCK_DOCUMENTS", 40)  # so that one family spans several blocks
    rng = random.Random(5)
    rows = [(900, None), (901, ""), (902, " \n"), (903, "One"), (904, "one"), (905, "one two"), (906, "É x y z"), (907, "é x y z"), (908, "w " * 30_000)]
    for family in range(12):
        words = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([12, 60, 200]))]
        rows += [(len(rows), edited(rng, words, rng.randrange(0, 2 + len(words) // 20))) for _ in range(100 if family == 0 else 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {tuple(r) for r in near_dedup.near_duplicates(docs, size=size, percent=percent).collect()}
    assert got == brute_force(rows, size, percent)


def test_copies_among_many_texts_that_share_a_passage(spark):
    """The smallest text of many buckets shares only the passage with the copies filed there."""
    rng = random.Random(8)
    passage = [f"p{k}" for k in range(60)]
    rows = [(k, " ".join(passage + [f"w{rng.randrange(10 ** 6)}" for _ in range(45)])) for k in range(800)]
    rows += [(10_000 + k, f"{rows[-1 - k][1]} end{k}") for k in range(0, 20)]
    got = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {d: c for d, c in got.items() if c != d} == {10_000 + k: 799 - k for k in range(20)}


def test_copies_whose_buckets_are_led_by_other_texts(spark):
    """For each band, a text with a smaller id holds just the words that fill the band."""
    words = [f"w{k}" for k in range(400)]
    filling = np.array([near_dedup.registers(near_dedup.shingles(w.encode(), 1)) for w in words]).argmax(axis=0)
    rows = [(k, " ".join(words[w] for w in sorted(set(band)))) for k, band in enumerate(filling.reshape(-1, near_dedup.band_registers(80)))]
    rows += [(100, " ".join(words)), (101, " ".join(words[30:])), (102, " ".join(words[:350] + ["new"]))]
    got = {tuple(r) for r in near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), size=1).collect()}
    assert got == brute_force(rows, 1, 80)
    assert {r[2] for r in got if r[0] >= 100} == {100}


@pytest.mark.parametrize("percent", [30, 50, 70])
def test_low_thresholds_find_nine_in_ten_pairs(spark, percent):
    """Each pair is as alike as the threshold asks, and nothing else is."""
    rng = random.Random(percent)
    rows = []
    for pair in range(200):
        common, own = 2 * percent + 6, 100 - percent
        shared = [f"w{rng.randrange(10 ** 9)}" for _ in range(common)]
        rows += [(2 * pair + k, " ".join(shared + [f"w{rng.randrange(10 ** 9)}" for _ in range(own)])) for k in (0, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(docs, size=1, percent=percent).collect()}
    assert set(got.items()) <= {(d, c) for d in got for c in (d, d - d % 2)}
    assert sum(got[d] == d - 1 for d in got if d % 2) >= 180


def test_landed_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    got = {tuple(r) for r in near_dedup.near_duplicates(docs, size=3, percent=85).collect()}
    assert got == brute_force(rows, 3, 85)


def test_empty_table_and_repeated_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_dedup.near_duplicates(empty).count() == 0
    rows = spark.createDataFrame([(1, "a b c d e f", "x"), (1, "a b c d e f", "x"), (2, "a b c d e f", "y"), (None, "a b c d e f", "z")], "doc_id long, text string, sketch string")
    kept = near_dedup.drop_near_duplicates(rows)
    assert kept.columns == rows.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "1", "None"]


def test_sketches_merge_and_estimate_similarity():
    rng = np.random.default_rng(3)
    a, b = (rng.integers(0, 2 ** 63, 4000).astype(np.uint64) for _ in range(2))
    one, two = near_dedup.registers(a), near_dedup.registers(b)
    assert (near_dedup.registers(np.union1d(a, b)) == np.maximum(one, two)).all()
    for share in (0, 2000, 3600, 4000):
        other = np.concatenate([a[:share], b[share:]])
        truth = share / (8000 - share)
        guess = near_dedup.similarity(one[None], near_dedup.registers(other)[None], np.array([4000]), np.array([4000]))[0]
        assert abs(guess - truth) < 0.15


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(k, k + 1) for k in range(100, 160)] + [(7, k) for k in range(200, 400)] + [(None, 3), (5, 5)]
    got = {tuple(r) for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {(k, 100) for k in range(101, 161)} | {(k, 7) for k in range(200, 400)}
