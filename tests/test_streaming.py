"""Streaming upsert and derived tables: resumable, order-independent, and equal to the
batch merge and a full recompute."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from liftlens.operators.lifecycle import lifecycle_segments, weekly_activity, weekly_frequency_of_activity
from liftlens.plans.jobs import merged_orders
from liftlens.sources.schemas import CLEAN_ORDER_COLUMNS, FEED_SCHEMA, ORDER_COLUMNS, ORDER_SCHEMA
from liftlens.streaming.buckets import BUCKETS, bucket_versions
from liftlens.streaming.orders import current_orders, read_stream, run_derived, run_feed_ingest, run_order_upsert


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _write_parts(df, folder, n_parts, order_col):
    """Split ``df`` into ``n_parts`` Parquet files in ``folder``, one per part."""
    os.makedirs(folder, exist_ok=True)
    parts = df.withColumn("_part", F.pmod(F.xxhash64(order_col), F.lit(n_parts)))
    for i in range(n_parts):
        parts.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/part-{i:03d}")


def test_upsert_resumes_and_matches_batch_merge(spark, sf0001, scratch):
    log = spark.read.parquet(f"{sf0001}/order_log.parquet").select(*ORDER_COLUMNS)
    feed = spark.read.parquet(f"{sf0001}/order_feed.parquet")
    feed_dir = f"{scratch}/feed"
    _write_parts(feed, feed_dir, 4, "line")
    log_dir = f"{scratch}/log"
    log.coalesce(2).write.parquet(log_dir)
    out = f"{scratch}/out"

    # First run sees two of the four feed parts, the second run the rest (a stop and restart).
    parts = sorted(os.listdir(feed_dir))
    staging = f"{scratch}/stream_feed"
    os.makedirs(staging)
    for p in parts[:2]:
        os.rename(f"{feed_dir}/{p}", f"{staging}/{p}")

    def run():
        log_s = read_stream(spark, log_dir, ORDER_SCHEMA, glob="*.parquet")
        feed_s = read_stream(spark, f"{staging}/*", FEED_SCHEMA, glob="*.parquet", max_files_per_trigger=1)
        run_order_upsert(log_s, feed_s, out)
        feed_q = read_stream(spark, f"{staging}/*", FEED_SCHEMA, glob="*.parquet")
        run_feed_ingest(feed_q, out)

    run()
    for p in parts[2:]:
        os.rename(f"{feed_dir}/{p}", f"{staging}/{p}")
    run()
    run()

    expected, bad = merged_orders(log, feed)
    assert _same(current_orders(spark, out), expected)
    quarantined = spark.read.parquet(f"{out}/quarantine").drop("batch")
    assert _same(quarantined, bad)


def test_merge_does_not_depend_on_repeats_or_order(spark, sf0001):
    log = spark.read.parquet(f"{sf0001}/order_log.parquet").select(*ORDER_COLUMNS)
    feed = spark.read.parquet(f"{sf0001}/order_feed.parquet")
    once, _ = merged_orders(log, feed)
    twice, _ = merged_orders(log.unionByName(log), feed.unionByName(feed).repartition(5, F.rand(1)))
    assert _same(once, twice)


def _moved_versions(spark, log, n):
    """Feed lines that move ``n`` logged orders to another logged customer an hour later.

    The lines are made up for the test from rows of the order log.
    """
    rows = log.filter(F.col("customer_id").isNotNull() & F.col("order_id").isNotNull()).orderBy("order_id").limit(n)
    others = log.filter(F.col("customer_id").isNotNull()).select(F.col("customer_id").alias("_to")).distinct().orderBy("_to").limit(n)
    w = Window.orderBy("order_id")
    v = Window.orderBy("_to")
    moved = rows.withColumn("_i", F.row_number().over(w)).join(others.withColumn("_i", F.row_number().over(v)), "_i")
    later = F.date_format(
        F.to_timestamp("order_created_at") + F.expr("INTERVAL 1 HOUR"), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
    )
    versions = moved.withColumn("customer_id", F.col("_to")).withColumn("order_created_at", later).select(*ORDER_COLUMNS)
    return versions.select(
        F.lit("moved.json").alias("feed_file"),
        F.row_number().over(Window.orderBy("order_id")).cast("long").alias("line_no"),
        F.current_timestamp().alias("arrived_at"),
        F.to_json(F.struct(*ORDER_COLUMNS)).alias("line"),
    )


def test_incremental_tables_match_a_full_recompute(spark, sf0001, scratch):
    log = spark.read.parquet(f"{sf0001}/order_log.parquet").select(*ORDER_COLUMNS)
    feed = spark.read.parquet(f"{sf0001}/order_feed.parquet")
    log_dir, feed_dir = f"{scratch}/log", f"{scratch}/feed"
    log.coalesce(2).write.parquet(log_dir)
    _write_parts(feed, feed_dir, 3, "line")
    moved = _moved_versions(spark, log, 5)
    moved.coalesce(1).write.parquet(f"{feed_dir}/part-999")
    everything = feed.unionByName(spark.read.parquet(f"{feed_dir}/part-999"))
    expected_orders, _ = merged_orders(log, everything)
    expected_orders = expected_orders.select(*CLEAN_ORDER_COLUMNS)

    cases = {
        "weekly_activity": (weekly_activity, None),
        "lifecycle_segments": (lifecycle_segments, None),
        "weekly_frequency": (weekly_activity, weekly_frequency_of_activity),
    }
    for name, (per_customer, summarize) in cases.items():
        want = summarize(per_customer(expected_orders)) if summarize else per_customer(expected_orders)
        # The second run finds no new input and must return the same table.
        for _ in range(2):
            log_s = read_stream(spark, log_dir, ORDER_SCHEMA, glob="*.parquet")
            feed_s = read_stream(spark, f"{feed_dir}/*", FEED_SCHEMA, glob="*.parquet", max_files_per_trigger=1)
            got = run_derived(spark, log_s, feed_s, f"{scratch}/{name}", per_customer, name, summarize=summarize)
            assert len([v for v in os.listdir(f"{scratch}/{name}/orders") if v.startswith("batch=")]) >= 4, name
            assert _same(got.select(*want.columns), want), name
            for kept in bucket_versions(spark, f"{scratch}/{name}/derived/{name}").values():
                assert 1 <= len(kept) <= 2, (name, kept)


def test_a_small_batch_rewrites_only_its_own_buckets(spark, sf0001, scratch):
    log = spark.read.parquet(f"{sf0001}/order_log.parquet").select(*ORDER_COLUMNS)
    log.coalesce(1).write.parquet(f"{scratch}/log")
    _moved_versions(spark, log, 1).coalesce(1).write.parquet(f"{scratch}/later")
    spark.createDataFrame([], FEED_SCHEMA).write.parquet(f"{scratch}/feed")

    def run():
        return run_derived(spark, read_stream(spark, f"{scratch}/log", ORDER_SCHEMA), read_stream(spark, f"{scratch}/feed", FEED_SCHEMA),
                           f"{scratch}/out", weekly_activity, "activity")

    run()
    spark.read.parquet(f"{scratch}/later").write.mode("append").parquet(f"{scratch}/feed")
    got = run()
    merged, _ = merged_orders(log, spark.read.parquet(f"{scratch}/feed"))
    assert _same(got, weekly_activity(merged).select(*got.columns))
    for table, touched in (("orders", 1), ("orders_by_customer", 2), ("derived/activity", 2)):
        versions = bucket_versions(spark, f"{scratch}/out/{table}").values()
        latest = max(max(v) for v in versions)
        assert len(versions) == BUCKETS and 1 <= sum(latest in v for v in versions) <= touched, table
