"""Weights, scores and ranks equal those of a plain Python version."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from liftlens.llm.queries import benchmark_like_sample
from liftlens.llm.resampling import crc32_spans, resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def brute_force(docs, target, sizes=(1, 1), percent=10, least_words=20):
    def found(text):
        words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % 10_000 for n in range(sizes[0], sizes[1] + 1) for i in range(len(words) - n + 1)]

    own = {doc_id: found(text) for doc_id, text in docs}
    source, wanted = (Counter(b for _, buckets in side for b in buckets) for side in (own.values(), [found(t) for _, t in target]))
    s_all, t_all = sum(source.values()), sum(wanted.values())
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (s_all + 10_000) / ((source[b] + 1) * (t_all + 10_000))))
    rows = {}
    for doc_id, (words, buckets) in own.items():
        h = int(sha256(f"2024:{'null' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, buckets))
        rows[doc_id] = [len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    chosen = sorted((d for d in own if own[d][0] >= least_words), key=lambda d: (-rows[d][2], d is not None, d or 0))
    for rank, doc_id in enumerate(chosen[:percent * len(chosen) // 100], 1):
        rows[doc_id][3] = rank
    return rows


def ranked(df):
    return {r[0]: list(r[1:]) for r in df.collect()}


def test_landed_documents_against_brute_force(spark, sf001):
    docs, target = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "benchmark"))
    got = ranked(benchmark_like_sample(spark, sf001))
    assert got == brute_force(docs.select("doc_id", "text").collect(), target.select("item_id", "text").collect())
    assert sum(r[3] is not None for r in got.values()) > 50


@pytest.mark.parametrize("sizes", [(1, 1), (1, 3)])
def test_odd_texts(spark, sizes):
    texts = [None, "", "...", "x" * 5000, "Été É 漢字 42-a", "a b c", "a b c", "a b c d", *["the end " * n for n in range(9, 15)]]
    docs = [(i or None, t) for i, t in enumerate(texts)]
    target = [(1, "the END. a b"), (2, None)]
    df = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as weight", "2 as rank")
    got = resample(df, spark.createDataFrame(target, "item_id long, text string"), percent=40, sizes=sizes)
    assert ranked(got) == brute_force(docs, target, sizes, percent=40)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a " * 30)], "doc_id long, text string")
    assert resample(none, some).count() == 0
    assert ranked(resample(some, none, percent=100))[1][3] == 1


def test_checksums_of_short_and_long_spans():
    random = np.random.default_rng(1)
    data = random.integers(0, 256, 5000).astype("u1")
    starts, lengths = random.integers(0, 2500, 600), np.array([1, 63, 64, 65, 128, 129, 2400, 7] * 75)
    assert crc32_spans(data, starts, lengths).tolist() == [zlib.crc32(data[a:a + n].tobytes()) for a, n in zip(starts, lengths, strict=True)]
