"""The count at every prefix is what the tokenizer gives for that prefix."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from liftlens.llm.prefix_tokens import PrefixCounts, count_prefixes, longest_prefix, total_tokens
from liftlens.llm.queries import token_counts


@pytest.fixture(scope="module")
def folder():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR names no tokenizers")
    return os.environ["TOKENIZER_DIR"]


def encoded(tokenizer, texts):
    return [len(e.ids) for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_every_prefix_of_mixed_texts(folder):
    path = os.path.join(folder, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    with open(path, "rb") as file:
        counter = PrefixCounts(file.read())
    parts = ["a", "an", "the", "The", "ing", "e", "s", "aaaa", "1", "-", "'", "'re", "'s", "\xe9", "é", "̧", "İ", "Σ", "漢",
             "한", "\U0001f600", ".", "<|endoftext|>", "<|end", " ", "\t", "　", "\x1c", "\n\n"]
    choose = random.Random(5)
    for _ in range(800):
        text = "".join(choose.choices(parts, k=choose.randint(1, 14)))
        assert counter.count(text).tolist() == encoded(tokenizer, [text[:n] for n in range(1, len(text) + 1)]), text


def test_whole_documents(spark, sf001, folder):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    want = encoded(Tokenizer.from_file(os.path.join(folder, "word_bpe_49k.json")), [d.text or "" for d in docs])
    got = {r.doc_id: r for r in token_counts(spark, sf001).collect()}
    assert len(got) == len(docs)
    for doc, n in zip(docs, want, strict=True):
        assert tuple(got[doc.doc_id]) == (doc.doc_id, len((doc.text or "").encode()), n, n > 2048)


def test_truncation_and_odd_rows(spark, folder):
    path = os.path.join(folder, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = [None, "", " ", "word, " * 3000, "x" * 20_000, "one two three four", "one two three four"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, prefix_tokens int")
    rows = count_prefixes(docs, path).select("*", total_tokens(F.col("prefix_tokens")).alias("n"), longest_prefix(F.col("prefix_tokens"), 3).alias("cut")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert len(r.prefix_tokens) == len(text) and [r.n] == encoded(tokenizer, [text])
        assert encoded(tokenizer, [text[:r.cut]])[0] <= 3
        assert all(n > 3 for n in r.prefix_tokens[r.cut:])
    assert count_prefixes(docs.limit(0), path).count() == 0


def test_other_kinds_of_tokenizer_are_refused(spark, folder):
    with pytest.raises(ValueError, match="word ends"):
        count_prefixes(spark.createDataFrame([(1, "a")], "doc_id long, text string"), os.path.join(folder, "byte_bpe_50k.json"))
