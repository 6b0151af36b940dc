"""Joins with chosen ids give the same rows whether or not the ids are broadcast."""

from __future__ import annotations

import pytest

from liftlens.llm.lookup import join_chosen


@pytest.mark.parametrize("how", ["inner", "left_anti"])
def test_broadcast_and_bit_table_agree(spark, how):
    rows = spark.createDataFrame([(k % 3000 if k % 7 else None, f"t{k}") for k in range(5000)] + [(5, "same")] * 500, "doc_id long, text string")
    chosen = spark.createDataFrame([(k, k % 4) for k in range(0, 9000, 5)], "doc_id long, extra long")
    small, large = (join_chosen(rows, chosen, "doc_id", how, most=most) for most in (10_000, 0))
    assert small.columns == large.columns
    assert sorted(map(str, small.collect())) == sorted(map(str, large.collect()))
    assert sorted(map(str, join_chosen(rows, chosen.limit(0), "doc_id", how, most=-1).collect())) == (sorted(map(str, rows.collect())) if how == "left_anti" else [])
