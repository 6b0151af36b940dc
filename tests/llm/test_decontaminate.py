"""Planted benchmark passages are found, exact or edited, and clean texts are left alone."""

from __future__ import annotations

import random
import re

from liftlens.llm.decontaminate import drop_contaminated, find_benchmark_passages


def words(text):
    return [w for w in re.split(r"[\W_]+", text.lower()) if w]


def test_landed_documents(spark, sf001):
    docs, items = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "benchmark"))
    passages = {r.item_id: f" {' '.join(words(r.text))} " for r in items.collect()}
    want = {(r.doc_id, i) for r in docs.collect() for i, p in passages.items() if p in f" {' '.join(words(r.text))} "}
    got = {(r.doc_id, r.item_id) for r in find_benchmark_passages(docs, items).collect()}
    assert want and want == got


def test_edited_passages(spark):
    # Made-up words stand for the benchmark and the documents around it.
    rng = random.Random(4)
    text = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    items = [(i, text(60)) for i in range(30)]
    rows, want = [], set()
    for i, item in items:
        near, far = list(item), list(item)
        near[30] = "changed"
        for k in range(4, 60, 5):
            far[k] = "changed"
        rows += [(3 * i, " ".join(text(100) + near + text(50))), (3 * i + 1, " ".join(text(9) + far)), (3 * i + 2, " ".join(text(5) + item[:31] + ["new"] + item[31:]).upper())]
        want |= {(3 * i, i), (3 * i + 2, i)}
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in items], "item_id long, text string")
    found = find_benchmark_passages(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == want
    assert all(r.similarity >= 0.8 for r in found)


def test_edited_passages_of_items_that_share_text(spark):
    # Made-up words stand for the benchmark and the documents around it.
    rng = random.Random(6)
    text = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    twice, preamble = text(60), text(40)
    items = [(1, twice), (2, twice), (3, text(60)), (3, text(60))] + [(i, preamble + text(20)) for i in range(10, 15)]
    held = [(1, twice), (3, items[3][1]), (10, items[4][1])]
    rows = [(i, " ".join(text(30) + item[:50] + ["changed"] + item[51:] + text(30))) for i, item in held]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in items], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.similarity for r in find_benchmark_passages(docs, benchmark).collect()}
    assert found.keys() == {(1, 1), (1, 2), (3, 3), (10, 10)}
    assert all(0.8 <= s < 1 for s in found.values())


def test_odd_rows(spark):
    passage = "one two three four five six seven eight nine ten"
    rows = [(1, None, "a"), (2, "", "b"), (3, passage, "c"), (3, passage, "c"), (None, passage, "d"), (4, "one two three", None), (5, f"{passage}. " * 4000, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id string")
    items = spark.createDataFrame([(1, passage), (1, passage), (2, passage), (3, "too short"), (4, None), (None, passage)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_benchmark_passages(docs, items).collect()} == {(d, i) for d in (3, 5, None) for i in (1, 2)}
    kept = drop_contaminated(docs, items)
    assert kept.columns == docs.columns and sorted(str(r.doc_id) for r in kept.collect()) == ["1", "2", "4", "None"]
    assert find_benchmark_passages(docs.limit(0), items).count() == 0
    assert find_benchmark_passages(docs, items.limit(0)).count() == 0
