"""Streaming jobs give what the batch jobs give, for tables of one file and of many, after
new files and after replaced tables."""

from __future__ import annotations

import shutil

import pytest

from liftlens.plans import jobs as batch
from liftlens.streaming import jobs as stream

PAIRS = [
    (stream.stream_scan_order_feed, batch.scan_order_feed),
    (stream.stream_feed_quarantine, batch.feed_quarantine),
    (stream.stream_order_upsert, batch.order_upsert),
]
TABLES = ["order_log", "order_feed", "merchants", "assignment_archives"]


def rows(df, columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def check(spark, folder, pairs=PAIRS):
    for streamed, whole in pairs:
        want = whole(spark, folder)
        got = streamed(spark, folder)
        assert rows(got, want.columns) == rows(want, want.columns) != [], streamed.__name__


def _batch_metrics(spark, folder):
    return batch.customer_metrics_job(spark, folder)


def test_tables_of_many_files(spark, sf0001, scratch):
    for table in TABLES:
        df = spark.read.parquet(f"{sf0001}/{table}.parquet")
        if table == "order_feed":
            late = df.filter("line_no % 2 = 0")
            df = df.filter("line_no % 2 = 1")
        df.repartition(2).write.parquet(f"{scratch}/{table}.parquet")
    check(spark, scratch)
    late.write.mode("append").parquet(f"{scratch}/order_feed.parquet")
    check(spark, scratch)


def test_replaced_single_files(spark, sf0001, data_root, scratch):
    for table in TABLES:
        shutil.copyfile(f"{sf0001}/{table}.parquet", f"{scratch}/{table}.parquet")
    check(spark, scratch, PAIRS[:1])
    shutil.copyfile(f"{data_root}/sf0.01/order_feed.parquet", f"{scratch}/order_feed.parquet")
    check(spark, scratch, PAIRS[:1])


@pytest.mark.parametrize("pair", [
    (stream.stream_weekly_activity, batch.weekly_activity), (stream.stream_customer_metrics, _batch_metrics)], ids=["activity", "metrics"])
def test_derived_tables_follow_changed_inputs(spark, sf0001, scratch, pair):
    for table in TABLES:
        df = spark.read.parquet(f"{sf0001}/{table}.parquet")
        (df.limit(0) if table == "order_feed" else df).repartition(1).write.parquet(f"{scratch}/{table}.parquet")
    check(spark, scratch, [pair])
    merchants = spark.read.parquet(f"{sf0001}/merchants.parquet")
    merchants.replace({"1": "5"}, subset=["price_range"]).write.mode("overwrite").parquet(f"{scratch}/merchants.parquet")
    check(spark, scratch, [pair])


def test_a_rewritten_folder_gives_no_line_twice(spark, sf0001, scratch):
    for table in TABLES[:2]:
        spark.read.parquet(f"{sf0001}/{table}.parquet").repartition(2).write.parquet(f"{scratch}/{table}.parquet")
    check(spark, scratch)
    spark.read.parquet(f"{sf0001}/order_feed.parquet").repartition(3).write.mode("overwrite").parquet(f"{scratch}/order_feed.parquet")
    check(spark, scratch)


def test_a_repeated_merge_leaves_its_table_unchanged(spark, sf0001):
    first, second = (sorted(batch.order_upsert(spark, sf0001).inputFiles()) for _ in range(2))
    assert first == second != []


@pytest.mark.parametrize("job", ["stream_weekly_activity", "stream_weekly_frequency", "stream_lifecycle_segments"])
def test_activity_jobs_keep_no_item_lists(spark, sf0001, job):
    getattr(stream, job)(spark, sf0001)
    out = stream.job_dir(spark, sf0001, job.removeprefix("stream_"), ("order_log", "order_feed"))
    for table in ("orders", "orders_by_customer"):
        assert {"items", "merchant_id", "origin_platform"}.isdisjoint(spark.read.parquet(f"{out}/{table}").columns)


@pytest.mark.parametrize("pair", [
    (stream.stream_customer_metrics, batch.customer_metrics_job), (stream.stream_experiment_readout, batch.experiment_readout)], ids=["metrics", "readout"])
def test_metrics_follow_later_versions(spark, sf0001, scratch, pair):
    feed = spark.read.parquet(f"{sf0001}/order_feed.parquet")
    for table in TABLES:
        df = feed.filter("line_no % 2 = 1") if table == "order_feed" else spark.read.parquet(f"{sf0001}/{table}.parquet")
        df.repartition(1).write.parquet(f"{scratch}/fed/{table}.parquet")
        if table != "order_log":
            df.limit(0 if table == "order_feed" else 1_000_000).write.parquet(f"{scratch}/merged/{table}.parquet")
    streamed, whole = pair
    streamed(spark, f"{scratch}/fed")
    feed.filter("line_no % 2 = 0").write.mode("append").parquet(f"{scratch}/fed/order_feed.parquet")
    batch.order_upsert(spark, f"{scratch}/fed").write.parquet(f"{scratch}/merged/order_log.parquet")
    want, got = whole(spark, f"{scratch}/merged"), streamed(spark, f"{scratch}/fed")

    def rounded(df):
        return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.select(*want.columns).collect()), key=repr)

    assert rounded(got) == rounded(want) != []
    name = streamed.__name__.removeprefix("stream_")
    out = stream.job_dir(spark, f"{scratch}/fed", name, ("order_log", "order_feed"), stream.LOOKED_UP)
    for table in ("orders", "orders_by_customer"):
        assert "items" not in spark.read.parquet(f"{out}/{table}").columns
