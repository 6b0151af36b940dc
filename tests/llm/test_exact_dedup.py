"""Exact deduplication against a brute-force grouping."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pytest

from liftlens.llm.exact_dedup import drop_exact_duplicates, exact_duplicates, flag_possible_repeats

ROWS = [(5, "a  b"), (2, "a b"), (9, "a\tb"), (7, "A b"), (1, None), (3, ""), (8, " "), (4, "x" * 200_000), (6, "x" * 200_000), (10, "a b")]


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return {(d, min(ids), len(ids), d == min(ids), hashlib.sha256(text.encode()).hexdigest())
            for text, ids in groups.items() for d in ids}


@pytest.mark.parametrize("rows", [ROWS, [], [(k, f"same {k % 3}") for k in range(400)]])
def test_groups_equal_brute_force(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {tuple(r) for r in exact_duplicates(docs).collect()} == expected(rows)


def test_landed_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    assert {tuple(r) for r in exact_duplicates(docs).collect()} == expected(rows)


def test_only_possible_repeats_are_flagged(spark):
    rows = spark.createDataFrame([(f"d{k if k < 900 else 899}",) for k in range(1000)], "digest string")
    flagged = flag_possible_repeats(rows, rows).filter("maybe_repeated").collect()
    assert sum(r.digest == "d899" for r in flagged) == 101
    assert len(flagged) < 180


def test_drop_keeps_all_columns_and_one_row_for_each_text(spark):
    rows = [(2, "a b", "p", 1), (2, "a b", "p", 1), (1, "a  b", "q", 2), (3, None, None, None), (None, "c", "r", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string, maybe_repeated int")
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, "a  b", "q", 2), (3, None, None, None), (None, "c", "r", 3)], key=str)
