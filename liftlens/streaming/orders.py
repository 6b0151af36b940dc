"""Structured Streaming: ingest the order feed and keep the order table current.

Two streaming queries, each with its own checkpoint:

* **feed ingest** - each micro-batch of feed lines is parsed once; valid rows are
  appended to the parsed-feed table and invalid lines to a separate quarantine table,
  both partitioned by batch id. A replayed batch overwrites its own partition, so after a
  stop and restart no line is lost or applied twice.
* **order upsert** - the order log and the parsed feed are one stream of candidate order
  versions. The order table is dealt to buckets by order id (see ``buckets``); each batch
  merges its candidates into the buckets they belong to, keeping the candidate with the
  latest order instant (the same total order as batch cleaning). No watermark is used, so a
  line is never dropped for arriving late, and because the latest version does not depend on
  order or repetition, neither does the table. Orders are kept in files alone: executors
  hold no state between batches.

Derived tables are maintained per customer. Weekly activity, lifecycle segments and
customer metrics depend only on one customer's own orders, so a second table of the orders is
dealt to buckets by customer. It holds only what the derived table needs of an order, such as
its item total in place of its item list. After each upsert batch the buckets of the customers
it touches are brought up to date: those of the changed orders and those that held these orders
before (an order can move between customers); the merge notes both beside each order. The derived rows of these buckets are computed again,
all others stay as they are. Figures over all customers (weekly frequency, the readout) are
then computed from the maintained customer-grain table, never from the order history.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from liftlens.operators.cleaning import drop_missing, latest_per_key
from liftlens.session import work_path
from liftlens.sources.feed import parse_feed, split_feed
from liftlens.sources.schemas import CLEAN_ORDER_COLUMNS, ORDER_COLUMNS, ORDER_SCHEMA
from liftlens.sources.tables import file_system, path_exists
from liftlens.streaming.buckets import drop_superseded, read_buckets, touched_buckets, write_buckets


def read_stream(spark: SparkSession, folder: str, schema, glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet folder as a stream under a declared schema; ``glob`` picks file names."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


# Version of the state and tables the streaming jobs keep. It is part of every job
# folder's name, so a job never resumes state written by another version; it is raised
# whenever the folder layout or the content of a derived table changes.
STATE_LAYOUT = 9


def stream_dir(spark: SparkSession, name: str, *inputs: str) -> str:
    """Stable work folder of a streaming job over given inputs, so a rerun resumes it."""
    tag = hashlib.sha1("|".join([f"layout={STATE_LAYOUT}", *inputs]).encode()).hexdigest()[:12]
    return work_path(spark, "streams", f"{name}-{tag}")


def _run(writer, checkpoint: str):
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def run_feed_ingest(feed: DataFrame, out_dir: str) -> tuple[str, str]:
    """Parse a streaming feed into the parsed table and the quarantine table.

    Returns the two table folders (``parsed`` and ``quarantine`` under ``out_dir``).
    """
    parsed_dir, quarantine_dir = f"{out_dir}/parsed", f"{out_dir}/quarantine"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # both outputs read it
        valid, bad = split_feed(batch)
        valid.write.mode("overwrite").parquet(f"{parsed_dir}/batch={batch_id}")
        bad.write.mode("overwrite").parquet(f"{quarantine_dir}/batch={batch_id}")
        batch.unpersist()

    _run(feed.writeStream.foreachBatch(write_batch), f"{out_dir}/_checkpoints/ingest")
    return parsed_dir, quarantine_dir


def read_batches(spark: SparkSession, folder: str, schema) -> DataFrame:
    """Union of all batch partitions of a table written by a streaming job; empty before the
    first batch."""
    if not path_exists(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder).select(*[f.name for f in schema.fields])


def upsert_candidates(log: DataFrame, feed: DataFrame) -> DataFrame:
    """Order log rows plus valid feed lines as 13-column candidate order versions."""
    return log.select(*ORDER_COLUMNS).unionByName(parse_feed(feed).select(*ORDER_COLUMNS))


def current_orders(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current order table: the latest version of every order."""
    return read_buckets(spark, f"{out_dir}/orders", ORDER_SCHEMA)


def run_order_upsert(
    log: DataFrame,
    feed: DataFrame,
    out_dir: str,
    on_update: Callable[[DataFrame, int], None] | None = None,
    columns: Sequence[str] = ORDER_COLUMNS,
    per_version: Callable[[DataFrame], DataFrame] = lambda versions: versions,
) -> str:
    """Keep the order table current; returns its folder.

    A table of fewer ``columns`` keeps the same versions if these are ``order_id`` and the first
    ones of ``TIE_BREAK``. ``per_version`` may replace wide columns of a version by what is needed
    of them, before any version is shuffled or stored. ``on_update(changed, N)`` runs once batch N is merged, with the
    current version of each order that it names and ``moved_from``: the customer who had the
    order before, if that was another one.
    """
    folder = f"{out_dir}/orders"
    candidates = per_version(drop_missing(upsert_candidates(log, feed)).select(*columns))
    schema = candidates.schema
    written: list[int] = []

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        touched = touched_buckets(batch, "order_id")
        if touched:
            old = read_buckets(spark, folder, schema, touched, before=batch_id)
            write_buckets(_merged(old, batch), "order_id", folder, batch_id, touched)
            if on_update is not None:
                marked = StructType([*schema.fields, *MARKS.fields])
                merged = read_buckets(spark, folder, marked, touched, before=batch_id + 1)
                on_update(merged.filter("named").drop("named"), batch_id)
        drop_superseded(spark, folder, batch_id, written)
        written.append(batch_id)

    _run(candidates.writeStream.foreachBatch(merge_batch), f"{out_dir}/_checkpoints/upsert")
    return folder


# What a merge notes beside each order: whether its batch named it, and the customer it left.
MARKS = StructType().add("named", "boolean").add("moved_from", "string")


def _merged(old: DataFrame, new: DataFrame) -> DataFrame:
    """The latest version of every order of both, with :data:`MARKS`.

    Both tables are combined in one aggregation, so each version is shuffled once.
    """
    versions = old.withColumns({"named": F.lit(False), "moved_from": F.col("customer_id")}).unionByName(
        new.withColumns({"named": F.lit(True), "moved_from": F.lit(None).cast("string")}))
    latest = latest_per_key(versions, largest=("named", "moved_from"))
    return latest.withColumn("moved_from", F.when(F.col("moved_from") != F.col("customer_id"), F.col("moved_from")))


def _other_orders(orders: DataFrame, changed: DataFrame) -> DataFrame:
    """Rows of ``orders`` whose ``order_id`` does not occur in ``changed`` (NULL ids match NULL)."""
    ids = changed.select(F.col("order_id").alias("_id"))
    return orders.join(ids, orders["order_id"].eqNullSafe(ids["_id"]), "left_anti")


def run_derived(
    spark: SparkSession,
    log: DataFrame,
    feed: DataFrame,
    out_dir: str,
    per_customer: Callable[[DataFrame], DataFrame],
    name: str,
    summarize: Callable[[DataFrame], DataFrame] | None = None,
    columns: Sequence[str] = CLEAN_ORDER_COLUMNS,
    per_order: Callable[[DataFrame], DataFrame] = lambda orders: orders,
    per_version: Callable[[DataFrame], DataFrame] = lambda versions: versions,
) -> DataFrame:
    """Upsert the feed and keep ``per_customer(per_order(current clean orders))`` up to date.

    ``per_order`` looks at each order alone and keeps its ``order_id`` and ``customer_id``; it
    runs once for every changed order, and what it returns is kept by customer. ``per_customer``
    must return rows keyed by ``customer_id`` that depend only on that customer's orders. Each
    batch recomputes the buckets of the customers it touches; with ``summarize`` a summary of
    the whole table is then written to ``derived/<name>_summary/batch=N``. Returns the latest
    summary, or the current table. Only ``columns`` of the orders are kept, as ``per_version``
    returns them (see :func:`run_order_upsert`).
    """
    by_customer, folder = f"{out_dir}/orders_by_customer", f"{out_dir}/derived/{name}"
    written: list[int] = []
    kept = per_order(per_version(spark.createDataFrame([], ORDER_SCHEMA).select(*columns))).schema

    def refresh(changed: DataFrame, batch_id: int) -> None:
        session = changed.sparkSession
        left = changed.filter("moved_from IS NOT NULL").select(F.col("moved_from").alias("customer_id"))
        touched = touched_buckets(changed.select("customer_id").unionByName(left), "customer_id")
        old = read_buckets(session, by_customer, kept, touched, before=batch_id)
        orders = _other_orders(old, changed).unionByName(per_order(changed.drop("moved_from")))
        write_buckets(orders, "customer_id", by_customer, batch_id, touched)
        orders = read_buckets(session, by_customer, kept, touched, before=batch_id + 1)
        write_buckets(per_customer(orders), "customer_id", folder, batch_id, touched)
        if summarize is not None:
            summarize(table(session)).write.mode("overwrite").parquet(f"{folder}_summary/batch={batch_id}")
        for bucketed in (by_customer, folder):
            drop_superseded(session, bucketed, batch_id, written)
        written.append(batch_id)

    def table(session: SparkSession) -> DataFrame:
        return read_buckets(session, folder, per_customer(session.createDataFrame([], kept)).schema)

    run_order_upsert(log, feed, out_dir, on_update=refresh, columns=columns, per_version=per_version)
    if summarize is None:
        return table(spark)
    latest = latest_batch_path(spark, f"{folder}_summary")
    return spark.read.parquet(latest) if latest else summarize(table(spark))


def latest_batch_path(spark: SparkSession, folder: str) -> str | None:
    """Path of the highest ``batch=N`` partition under ``folder``, or None."""
    fs, where = file_system(spark, f"{folder}/batch=*")
    paths = [status.getPath() for status in fs.globStatus(where) or ()]
    return max(paths, key=lambda p: int(p.getName().split("=")[1])).toString() if paths else None
