"""The whole corpus pipeline removes planted documents and keeps the one they were made from."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_planted_documents_are_removed(spark, sf0001, scratch):
    docs, labels, benchmark = (spark.read.parquet(f"{sf0001}/{name}.parquet") for name in ("documents", "labels", "benchmark"))
    good = docs.join(labels.filter("quality = 1").select("doc_id"), "doc_id", "left_semi").filter("size(split(text, ' ')) > 150")
    source = good.orderBy("doc_id").limit(1)
    item = benchmark.filter("size(split(text, ' ')) > 20").orderBy("item_id").first().text
    # Made-up copies: with other white space, with one more word, and with a benchmark item inside.
    planted = {1_000_001: F.concat(F.lit(" \n"), F.trim("text")), 1_000_002: F.concat("text", F.lit(" more")),
               1_000_003: F.concat(F.array_join(F.reverse(F.split("text", " ")), " "), F.lit(f" {item}"))}
    rows = docs
    for doc_id, text in planted.items():
        rows = rows.unionByName(source.withColumn("doc_id", F.lit(doc_id).cast("long")).withColumn("text", text).select(docs.columns))
    for name, table in (("documents", rows), ("labels", labels), ("benchmark", benchmark)):
        table.write.parquet(f"{scratch}/{name}.parquet")
    kept = {r.doc_id for r in corpus_pipeline.run(spark, scratch).select("doc_id").distinct().collect()}
    assert source.first().doc_id in kept and not kept & planted.keys()
    assert len(kept) > docs.count() / 4
