"""Held-out accuracy of the quality classifier, and odd inputs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from liftlens.llm.quality import FEATURES, drop_low_quality, fit_hinge, fit_quality, score_quality


def test_held_out_accuracy(spark, data_root):
    folder = data_root / "sf0.1"
    docs, labels = spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")
    held = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    model = fit_quality(docs, labels.filter(~held), max_rows=1500)
    scored = score_quality(docs.select("doc_id", "text"), model, score_column="score").join(labels.filter(held), "doc_id").collect()
    right = {q: [(r.score >= 0.5) == q for r in scored if r.quality == q] for q in (0, 1)}
    assert all(sum(x) / len(x) > 0.97 for x in right.values())


def test_odd_inputs(spark):
    # Made-up texts and labels for this test.
    docs = spark.createDataFrame([(1, "good plain words", "a"), (2, "BAD!! BAD!! BAD!!", "b"), (3, None, "c"), (4, "", None), (4, "", None)], "doc_id long, text string, row string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (2, 0), (9, None), (None, 1)], "doc_id long, quality int")
    kept = drop_low_quality(docs, labels)
    assert kept.columns == docs.columns
    for some in (labels.limit(0), labels.filter("doc_id = 1")):
        scores = score_quality(docs, fit_quality(docs, some)).collect()
        assert len(scores) == 5 and all(0 <= r.quality_score <= 1 for r in scores)
    assert score_quality(docs.limit(0), fit_quality(docs, labels)).count() == 0


def test_a_clashing_score_column_is_replaced(spark):
    docs = spark.createDataFrame([(1, "some words", "old")], "doc_id long, text string, quality_score string")
    scored = score_quality(docs, fit_quality(docs, spark.createDataFrame([], "doc_id long, quality int")))
    assert sorted(scored.columns) == ["doc_id", "quality_score"] and scored.first().quality_score == 0.5


def test_coordinate_descent_reaches_the_least_hinge_loss():
    """The objective is convex: where no small step lowers it, it is least."""
    rng = np.random.default_rng(1)
    rows = [np.unique(rng.integers(0, 12, 6)) for _ in range(40)]
    labels = np.array([float(0 in r or rng.random() < 0.2) for r in rows])
    ratios = np.zeros(FEATURES)
    ratios[:12] = rng.normal(size=12) + 2
    x = np.zeros((40, 12))
    for i, r in enumerate(rows):
        x[i, r] = ratios[r] / np.sqrt(len(r))
    sign, cost = np.where(labels == 1, 1, -1), np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    loss = lambda w: w @ w / 2 + cost @ np.maximum(0, 1 - sign * (x @ w))
    best = (fit_hinge(rows, ratios, labels, rounds=2000) / np.where(ratios == 0, 1, ratios))[:12]
    assert all(loss(best + step) >= loss(best) - 1e-6 for size in (1e-3, 0.1, 1) for step in size * rng.normal(size=(300, 12)))
