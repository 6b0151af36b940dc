"""The manifest equals a hash tree built in plain Python, and any change of a row shows."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from liftlens.llm import merkle
from liftlens.llm.merkle import fold, path_digest, prove_rows, row_digest


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """Root and, for each leaf, its siblings with whether they stand before it."""
    paths, at, level = [[] for _ in nodes], list(range(len(nodes))), nodes
    while len(level) > 1:
        for leaf, i in enumerate(at):
            if i ^ 1 < len(level):
                paths[leaf].append(level[i ^ 1])
            at[leaf] = i // 2
        level = [h(*level[i:i + 2]) for i in range(0, len(level), 2)]
    return level[0], paths


def expected(rows):
    tag = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0] is not None, row[0], h(*map(tag, row)), row))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {}
    for name in names:
        groups[name].sort(key=lambda r: (r[0], r[1] or 0, r[2]))
        trees[name] = tree([r[2] for r in groups[name]])
    root, upper = tree([trees[n][0] for n in names])
    return sorted((str(r[3]), r[2], trees[n][0], root, h(*path, *up))
                  for n, up in zip(names, upper, strict=True) for r, path in zip(groups[n], trees[n][1], strict=True))


def proved(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    leaves = docs.select("*", row_digest(F.col("doc_id"), F.col("lang"), F.col("text")).alias("leaf"), F.lit(1).alias("root"))
    return prove_rows(leaves)


@pytest.mark.parametrize("levels", [2, 10])
def test_manifest_equals_a_tree_built_by_hand(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    rows = [(i, lang, f"text {i} é" * (i % 4)) for lang, n in (("en", 37), ("de", 1), ("fr", 16), (None, 3), ("ça", 2)) for i in range(n, 3 * n, 2)]
    rows += [(5, "en", None), (None, "en", ""), (7, "fr", "copy"), (7, "fr", "copy")]
    got = proved(spark, rows).withColumn("folded", fold(F.col("leaf"), F.col("path"))).withColumn("proof", path_digest(F.col("path"))).collect()
    assert sorted((str((r.doc_id, r.lang, r.text)), r.leaf, r.subroot, r.root, r.proof) for r in got) == expected(rows)
    assert all(r.folded == r.root for r in got)


def test_a_changed_row_gives_another_root(spark):
    changed = row_digest(F.col("doc_id"), F.col("lang"), F.concat("text", F.lit("!")))
    got = proved(spark, [(i, "en", "a") for i in range(9)]).withColumn("folded", fold(changed, F.col("path"))).collect()
    assert len(got) == 9 and all(r.folded != r.root for r in got)


def test_small_tables(spark):
    assert proved(spark, []).count() == 0
    only = proved(spark, [(1, None, None)]).first()
    assert only.leaf == only.subroot == only.root and only.path == []
