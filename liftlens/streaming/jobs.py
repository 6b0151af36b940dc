"""Streaming jobs over a folder of landed tables: the order feed is read as a stream of
lines, the order log as the table's starting content.

Each job keeps its progress in a checkpoint under the session's shared checkpoint folder
(one stable folder per job and input folder), runs until every available line is
processed, and returns its final table. Running a job again resumes from its checkpoint:
lines already processed are not applied twice, and new files are picked up. A job starts
afresh once files that it has processed are gone or replaced, and so do the metrics jobs when
merchants or assignments change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liftlens.operators.cleaning import ACTIVITY_COLUMNS
from liftlens.operators.enrich import attach_arm, attach_merchant, attach_segment
from liftlens.operators.items import with_items_total
from liftlens.operators.lifecycle import lifecycle_segments, weekly_activity, weekly_frequency_of_activity
from liftlens.operators.metrics import customer_metrics
from liftlens.plans.readout import distinct_rows, readout_from_metrics
from liftlens.sources.archives import scan_archive_rows
from liftlens.sources.schemas import FEED_SCHEMA, ORDER_SCHEMA, PARSED_FEED_SCHEMA, QUARANTINE_SCHEMA
from liftlens.sources.tables import is_folder, path_exists, read_source, source_path, table_files, table_version
from liftlens.streaming.orders import (
    current_orders,
    read_batches,
    read_stream,
    run_derived,
    run_feed_ingest,
    run_order_upsert,
    stream_dir,
)


# Tables that the metrics jobs read whole beside the stream.
LOOKED_UP = ("merchants", "assignment_archives")


def table_stream(spark: SparkSession, data_dir: str, name: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed table as a stream: its folder of Parquet files, or its single file, which
    Spark can only stream by name from the folder around it."""
    path = source_path(data_dir, name)
    if is_folder(spark, path):
        return read_stream(spark, path, schema, max_files_per_trigger=max_files_per_trigger)
    return read_stream(spark, data_dir, schema, glob=f"{name}.parquet", max_files_per_trigger=max_files_per_trigger)


def feed_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return table_stream(spark, data_dir, "order_feed", FEED_SCHEMA, max_files_per_trigger)


def log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_stream(spark, data_dir, "order_log", ORDER_SCHEMA)


def job_dir(spark: SparkSession, data_dir: str, name: str, streamed: tuple[str, ...], looked_up: tuple[str, ...] = ()) -> str:
    """The work folder of a job over ``data_dir``.

    While a streamed folder only gains files, its job keeps its folder and processes the new
    ones. If known files are gone or have changed, the folder was rewritten, perhaps with
    lines that were processed before, so the job starts afresh in a new one. It also does
    when a streamed table of a single file, or a looked-up table, is replaced: their versions
    are part of the name.
    """
    paths = [source_path(data_dir, t) for t in streamed]
    fixed = [p for p in paths if not is_folder(spark, p)] + [source_path(data_dir, t) for t in looked_up]
    base = stream_dir(spark, name, data_dir, *[table_version(spark, p) for p in fixed])
    files = {f for p in paths if is_folder(spark, p) for f in table_files(spark, p)}
    start = 0
    while path_exists(spark, f"{base}/{start}/inputs"):
        known = {r.value for r in spark.read.text(f"{base}/{start}/inputs").collect()}
        if known <= files:
            files -= known
            break
        start += 1
    if files:
        spark.createDataFrame([(f,) for f in sorted(files)], "value string").coalesce(1).write.mode("append").text(f"{base}/{start}/inputs")
    return f"{base}/{start}"


def _ingest(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    return run_feed_ingest(feed_stream(spark, data_dir), job_dir(spark, data_dir, name, ("order_feed",)))


def stream_scan_order_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed feed lines appended batch by batch to the parsed-feed table."""
    parsed, _ = _ingest(spark, data_dir, "feed_ingest")
    return read_batches(spark, parsed, PARSED_FEED_SCHEMA)


def stream_feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid feed lines diverted batch by batch to the quarantine table."""
    _, quarantine = _ingest(spark, data_dir, "feed_ingest")
    return read_batches(spark, quarantine, QUARANTINE_SCHEMA)


def stream_order_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order table kept current by upserting each valid feed line by order id."""
    out = job_dir(spark, data_dir, "order_upsert", ("order_log", "order_feed"))
    run_feed_ingest(feed_stream(spark, data_dir), out)
    run_order_upsert(log_stream(spark, data_dir), feed_stream(spark, data_dir), out)
    return current_orders(spark, out)


def _derived(spark: SparkSession, data_dir: str, name: str, per_customer, looked_up: tuple[str, ...] = (), **how) -> DataFrame:
    out = job_dir(spark, data_dir, name, ("order_log", "order_feed"), looked_up)
    return run_derived(spark, log_stream(spark, data_dir), feed_stream(spark, data_dir), out, per_customer, name, **how)


def stream_weekly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return _derived(spark, data_dir, "weekly_activity", weekly_activity, columns=ACTIVITY_COLUMNS)


def stream_weekly_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly frequency recomputed after each batch from the maintained activity table."""
    return _derived(spark, data_dir, "weekly_frequency", weekly_activity, summarize=weekly_frequency_of_activity, columns=ACTIVITY_COLUMNS)


def stream_lifecycle_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return _derived(spark, data_dir, "lifecycle_segments", lifecycle_segments, columns=ACTIVITY_COLUMNS)


def _metrics(spark: SparkSession, data_dir: str, name: str, **how) -> DataFrame:
    """Customer metrics kept up to date. Each order version's item list is added up as it is read,
    so no list is shuffled or stored. Price bands are looked up once for each changed order,
    segments and arms for the customers that it touches."""
    assignments = scan_archive_rows(read_source(spark, data_dir, "assignment_archives"))
    merchants = distinct_rows(read_source(spark, data_dir, "merchants"))

    def per_version(versions: DataFrame) -> DataFrame:
        return with_items_total(versions).drop("items")

    def per_order(orders: DataFrame) -> DataFrame:
        return attach_merchant(orders, merchants).drop("merchant_id")

    def per_customer(orders: DataFrame) -> DataFrame:
        # Dealt out by customer once, the orders need no further shuffles for weeks and gaps.
        segments = lifecycle_segments(orders.repartition("customer_id"))
        return customer_metrics(attach_arm(attach_segment(orders, segments), assignments))

    return _derived(spark, data_dir, name, per_customer, per_order=per_order, per_version=per_version, looked_up=LOOKED_UP, **how)


def stream_customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return _metrics(spark, data_dir, "customer_metrics")


def stream_experiment_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The readout recomputed after each batch from the maintained customer metrics."""
    return _metrics(spark, data_dir, "experiment_readout", summarize=lambda metrics: readout_from_metrics(metrics).coalesce(1))
