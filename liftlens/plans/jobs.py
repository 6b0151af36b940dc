"""Runnable jobs: each takes a session and the folder holding the landed source tables
(``order_log``, ``order_feed``, ``merchants``, ``consumers``, ``assignment_archives``,
one Parquet dataset each) and returns the job's result as a DataFrame.

Jobs that must leave a table behind (the readout, the merged order table, the feed
quarantine) write it under the session's shared checkpoint folder and return the table
as read back, so the returned DataFrame no longer carries the lineage that built it.
"""

from __future__ import annotations

import hashlib
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftlens.functions.text import strip_ws
from liftlens.operators import analysis, bootstrap, churn, cleaning, cohorts, distributions, inference, items, lifecycle, quality
from liftlens.operators.density import approx_kernel_density
from liftlens.operators.enrich import (
    attach_arm,
    attach_merchant,
    attach_segment,
    enrich_orders,
)
from liftlens.operators.joins import dealt_by_size
from liftlens.operators.metrics import customer_metrics, metrics_long
from liftlens.operators.ttest import arm_summary as arm_summary_op
from liftlens.operators.ttest import flag_lift, lookup_results, segmented_t_test
from liftlens.plans import readout
from liftlens.session import fresh_work_path, work_path
from liftlens.sources.archives import archive_member_inventory as member_inventory_op
from liftlens.sources.archives import scan_archive_rows
from liftlens.sources.exports import write_exports
from liftlens.sources.feed import parse_feed, quarantine_feed, split_feed
from liftlens.sources.schemas import ORDER_COLUMNS
from liftlens.sources.tables import path_exists, publish, read_source, source_path, table_version


# --- inputs -----------------------------------------------------------------------------

def _log(spark, d):
    return read_source(spark, d, "order_log")


def _archives(spark, d):
    return read_source(spark, d, "assignment_archives")


def _merchants(spark, d):
    return read_source(spark, d, "merchants")


def _clean(spark, d, extra=()):
    return cleaning.clean_orders(_log(spark, d), extra_columns=extra)


def _activity_orders(spark, d):
    """Clean orders with only the columns activity jobs read."""
    return cleaning.clean_orders(_log(spark, d), columns=cleaning.ACTIVITY_COLUMNS)


def _assignments(spark, d):
    return scan_archive_rows(_archives(spark, d))


def _segments(spark, d):
    return lifecycle.lifecycle_segments(_activity_orders(spark, d))


def _metrics(spark, d):
    return readout.customer_metrics_of(_log(spark, d), _archives(spark, d), _merchants(spark, d))


def _gmv(spark, d):
    return readout.gmv_per_user_of(_log(spark, d), _archives(spark, d), _merchants(spark, d))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at a new ``path`` and return the table read back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def staged(df: DataFrame, name: str) -> DataFrame:
    """An intermediate that a job reads more than once, written once to the shared work
    folder and returned as read back.

    Without it every reference would rerun the plan behind it (for the customer metrics:
    the order deduplication, the lifecycle window, the archive scan and four joins), and a
    scalar subquery cannot even share the other references' shuffles. The written table
    also cuts the lineage, so a lost executor recomputes from it, not from the raw log.
    """
    return write_table(df, fresh_work_path(df.sparkSession, f"stage-{name}"))


# --- sources ----------------------------------------------------------------------------

def scan_order_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid order-feed lines as typed order rows (declared schema, strict JSON types)."""
    return parse_feed(read_source(spark, data_dir, "order_feed"))


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid order-feed lines with their reason, written to a quarantine table."""
    bad = quarantine_feed(read_source(spark, data_dir, "order_feed"))
    return write_table(bad, fresh_work_path(spark, "feed_quarantine"))


def scan_merchants_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rows of the restaurant export, every column as text."""
    return readout.distinct_rows(_merchants(spark, data_dir))


def scan_consumers_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rows of the customer export, every column as text."""
    return readout.distinct_rows(read_source(spark, data_dir, "consumers"))


def scan_assignment_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (customer_id, is_target) rows of all CSV members of all archives."""
    return _assignments(spark, data_dir)


def archive_member_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every archive member with what the archive scan does with it."""
    return member_inventory_op(_archives(spark, data_dir))


def load_source_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register order, consumer, restaurant and ab_test_ref and report their sizes."""
    tables = {
        "order": _clean(spark, data_dir),
        "consumer": readout.distinct_rows(read_source(spark, data_dir, "consumers")),
        "restaurant": readout.distinct_rows(_merchants(spark, data_dir)),
        "ab_test_ref": _assignments(spark, data_dir),
    }
    sizes = None
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
        row = spark.table(name).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns")
        )
        sizes = row if sizes is None else sizes.unionByName(row)
    return sizes


# --- cleaning ---------------------------------------------------------------------------

def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest version of each order with a customer; registered as the table ``order``."""
    df = _clean(spark, data_dir)
    df.createOrReplaceTempView("order")
    return spark.table("order")


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest row of each order id in the raw log, whatever its customer."""
    return cleaning.latest_per_key(_log(spark, data_dir))


def superseded_order_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with a customer that cleaning discards for another version of the order."""
    return cleaning.superseded_versions(cleaning.drop_missing(_log(spark, data_dir)))


def repeated_order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeats in the raw order log with their number of copies."""
    return cleaning.repeated_rows(_log(spark, data_dir))


def order_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw order rows the readout cannot place, with the first failing check."""
    return cleaning.order_quarantine(_log(spark, data_dir))


def merchant_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restaurant ids listed with more than one distinct row."""
    return quality.merchant_conflicts(readout.distinct_rows(_merchants(spark, data_dir)))


def assignment_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with an ambiguous assignment."""
    return quality.assignment_conflicts(_assignments(spark, data_dir))


def referential_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean orders lacking a merchant, an arm, a week or an item total."""
    return quality.referential_gaps(
        _clean(spark, data_dir), readout.distinct_rows(_merchants(spark, data_dir)), _assignments(spark, data_dir)
    )


def item_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean orders per item-list status."""
    return items.item_quality_report(_clean(spark, data_dir))


# --- lifecycle --------------------------------------------------------------------------

def weekly_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per ordering customer per week, to one decimal."""
    return lifecycle.weekly_frequency(_activity_orders(spark, data_dir))


def approx_weekly_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly orders per customer from mergeable distinct-count sketches."""
    return lifecycle.approx_weekly_frequency(_activity_orders(spark, data_dir))


def weekly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders per customer and week."""
    return lifecycle.weekly_activity(_activity_orders(spark, data_dir))


def activity_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous active week, its count and the gap, per customer week."""
    return lifecycle.activity_gaps(lifecycle.weekly_activity(_activity_orders(spark, data_dir)))


def lifecycle_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifecycle label of every customer week with orders."""
    return _segments(spark, data_dir)


def segment_mix_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.segment_mix_by_week(_segments(spark, data_dir))


def segment_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.segment_transitions(_segments(spark, data_dir))


def customer_lifetime_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = cleaning.clean_orders(_log(spark, data_dir), columns=cleaning.AMOUNT_COLUMNS)
    return analysis.customer_lifetime_summary(orders, lifecycle.lifecycle_segments(orders))


def churn_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.churn_watchlist(staged(lifecycle.weekly_activity(_activity_orders(spark, data_dir)), "activity"))


def churn_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each current customer is to skip the next week.

    Scores the latest full week and, as a backtest, the week before it. Order versions dated
    after a scored week are left out before cleaning, so they cannot reach its scores.
    """
    segments = staged(_segments(spark, data_dir), "segments")
    last = churn.last_full_week(segments)
    scored = segments.filter("false").select(F.col("week").alias("as_of_week"), "customer_id", "customer_categorization", F.lit(0.0).alias("churn_risk"))
    for week in (last - timedelta(7), last) if last else ():
        known = churn.orders_until(_log(spark, data_dir), week)
        activity = staged(lifecycle.weekly_activity(cleaning.clean_orders(known, columns=cleaning.ACTIVITY_COLUMNS)), "activity")
        current = segments.filter(F.col("week") == F.lit(week))
        scored = scored.unionByName(current.join(churn.churn_risk(activity, week), "customer_id").select(
            F.col("week").alias("as_of_week"), "customer_id", "customer_categorization", "churn_risk"))
    return scored


def stratified_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.stratified_assignment(staged(_segments(spark, data_dir), "segments"))


def weekly_retention_by_arm(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.weekly_retention_by_arm(
        staged(lifecycle.weekly_activity(_activity_orders(spark, data_dir)), "activity"),
        _assignments(spark, data_dir),
    )


def cohort_retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.cohort_retention_matrix(
        lifecycle.weekly_activity(_activity_orders(spark, data_dir)), _assignments(spark, data_dir)
    )


def retention_curve_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the coupon brings customers back: a test for each week after the first."""
    activity = staged(lifecycle.weekly_activity(_activity_orders(spark, data_dir)), "activity")
    return cohorts.retention_curve_test(activity, _assignments(spark, data_dir))


def loyalty_offer_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where and when each active customer usually orders, to aim loyalty discounts."""
    orders = cleaning.clean_orders(_log(spark, data_dir), columns=(*cleaning.MERCHANT_COLUMNS, "merchant_timezone"))
    return cohorts.loyalty_offer_targets(orders, _segments(spark, data_dir))


def assignment_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.assignment_balance(_assignments(spark, data_dir), _activity_orders(spark, data_dir))


# --- items and joins --------------------------------------------------------------------

def exploded_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return items.exploded_items(_clean(spark, data_dir))


def item_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return items.item_totals(items.exploded_items(_clean(spark, data_dir)))


def join_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = _activity_orders(spark, data_dir)
    joined = attach_segment(orders, lifecycle.lifecycle_segments(orders), keep_week=True)
    return joined.select("order_id", "customer_id", "week", "customer_categorization")


def join_arm(spark: SparkSession, data_dir: str) -> DataFrame:
    joined = attach_arm(_activity_orders(spark, data_dir), _assignments(spark, data_dir))
    return joined.select("order_id", "customer_id", "is_target")


def join_item_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return items.with_items_total(_clean(spark, data_dir)).select("order_id", "items_tt")


def join_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = cleaning.clean_orders(_log(spark, data_dir), columns=cleaning.MERCHANT_COLUMNS)
    joined = attach_merchant(orders, readout.distinct_rows(_merchants(spark, data_dir)))
    return joined.select("order_id", "merchant_id", "price_range")


def enriched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return readout.enriched_orders(_log(spark, data_dir), _archives(spark, data_dir), _merchants(spark, data_dir))


# --- metrics and tests ------------------------------------------------------------------

def customer_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _metrics(spark, data_dir)


def customer_metrics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics_long(_metrics(spark, data_dir))


def arm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return arm_summary_op(metrics_long(_metrics(spark, data_dir)))


def segmented_t_test_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return segmented_t_test(_metrics(spark, data_dir))


def experiment_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The readout, written as a table and returned as read back."""
    result = readout.readout_from_metrics(_metrics(spark, data_dir))
    return write_table(result.coalesce(1), fresh_work_path(spark, "experiment_readout"))


def exports_to_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The readout from compressed export files alone.

    The four sources are written as exports first; everything after that reads only these
    files. Registers ``order`` (cleaned), ``consumer``, ``restaurant`` and ``ab_test_ref``.
    """
    tables = [read_source(spark, data_dir, name) for name in ("order_log", "consumers", "merchants", "assignment_archives")]
    paths = write_exports(*tables, fresh_work_path(spark, "exports"))
    return write_table(readout.readout_of_exports(spark, paths).coalesce(1), fresh_work_path(spark, "exports_to_readout"))


def result_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    result = segmented_t_test(_gmv(spark, data_dir), metric_names=["gmv_per_user"])
    return lookup_results(result, [("new", "gmv_per_user"), ("active", "gmv_per_user")]).select(
        "customer_categorization", "metric", "mean_target", "mean_control", "t_statistic", "p_value"
    )


def _t_test_by(spark, data_dir, column: str, out: str) -> DataFrame:
    enriched = readout.enriched_orders(_log(spark, data_dir), _archives(spark, data_dir),
                                       _merchants(spark, data_dir), extra_columns=(column,))
    grouped = enriched.withColumn(out, F.upper(strip_ws(F.col(column))))
    return segmented_t_test(customer_metrics(grouped, by=[out]), by=[out])


def t_test_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    return _t_test_by(spark, data_dir, "origin_platform", "platform")


def t_test_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return _t_test_by(spark, data_dir, "delivery_address_state", "state")


def _long_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics_long(_metrics(spark, data_dir))


def welch_t_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """The readout with the unequal-variance test beside the pooled one."""
    return inference.welch_t_test(staged(_long_metrics(spark, data_dir), "metrics"))


def adjusted_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The readout with p-values adjusted for the number of tests."""
    return inference.adjust_p_values(readout.readout_from_metrics(_metrics(spark, data_dir)))


def lift_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative lifts with their 95% confidence intervals."""
    return inference.lift_confidence_intervals(_long_metrics(spark, data_dir))


def minimum_detectable_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """The smallest lift each segment's arms could show at 80% power."""
    return inference.minimum_detectable_effect(_long_metrics(spark, data_dir))


def rank_sum_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """The readout by ranks, which a few very large orders cannot move."""
    return distributions.rank_sum_test(staged(_long_metrics(spark, data_dir), "metrics"), staged)


def distribution_gap_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the arms' distributions differ anywhere."""
    return distributions.distribution_gap_test(staged(_long_metrics(spark, data_dir), "metrics"), staged)


def order_ratio_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value, items and share of dear restaurants per order, with intervals over customers."""
    return bootstrap.order_ratio_intervals(bootstrap.customer_totals(enriched_orders(spark, data_dir)))


def t_test_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    enriched = readout.enriched_orders(_log(spark, data_dir), _archives(spark, data_dir), _merchants(spark, data_dir))
    metrics = customer_metrics(enriched.withColumn("_all", F.lit(0)), by=["_all"])
    return flag_lift(segmented_t_test(metrics, by=["_all"])).drop("_all")


def _orders_by_week(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Enriched orders with their week, and the lifecycle segments.

    Item lists are added up as they are read, so versions are sorted without them. The enriched
    orders are dealt out by customer, which all later sums are grouped by.
    """
    log = _log(spark, data_dir)
    segments = staged(_segments(spark, data_dir), "segments")
    orders = cleaning.clean_orders(items.with_items_total(log), columns=(*cleaning.AMOUNT_COLUMNS, "items_tt"))
    enriched = enrich_orders(orders, segments, _assignments(spark, data_dir), readout.distinct_rows(_merchants(spark, data_dir)), keep_week=True)
    return dealt_by_size(enriched, "customer_id", log.count()), segments


def cumulative_weekly_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.cumulative_weekly_readout(*_orders_by_week(spark, data_dir))


def sequential_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly readouts with bounds that hold however often the test is looked at."""
    metrics = analysis.cumulative_metrics(*_orders_by_week(spark, data_dir))
    return inference.sequential_readout(metrics_long(metrics, ["as_of_week", "customer_categorization"]))


def readout_by_first_week_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """The readout by first week of the customers, to tell novelty from lasting effects."""
    enriched = readout.enriched_orders(_log(spark, data_dir), _archives(spark, data_dir),
                                       _merchants(spark, data_dir), keep_week=True)
    return cohorts.first_week_readout(enriched, lifecycle.weekly_activity(_activity_orders(spark, data_dir)))


def price_band_mix_by_arm(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.price_band_mix_by_arm(enriched_orders(spark, data_dir))


def merchant_arm_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.merchant_arm_totals(enriched_orders(spark, data_dir))


def weekly_segment_arm_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    enriched = readout.enriched_orders(_log(spark, data_dir), _archives(spark, data_dir),
                                       _merchants(spark, data_dir), keep_week=True)
    return analysis.weekly_segment_arm_totals(enriched)


def cap_exceedances(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.cap_exceedances(_gmv(spark, data_dir))


def approx_metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.approx_metric_quantiles(metrics_long(_metrics(spark, data_dir)))


# --- distributions ----------------------------------------------------------------------

def cohort_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    return readout.cohort_slice(_gmv(spark, data_dir))


def kernel_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return readout.cohort_density(staged(_gmv(spark, data_dir), "gmv"))


def approx_kernel_density_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_kernel_density(readout.cohort_slice(staged(_gmv(spark, data_dir), "gmv")),
                                 ["customer_categorization", "is_target"], "gmv_per_user")


def distribution_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return readout.distribution_comparison(staged(_gmv(spark, data_dir), "gmv"))


def density_all_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return readout.density_all_groups(staged(_metrics(spark, data_dir), "metrics"))


# --- the order feed ---------------------------------------------------------------------

def feed_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.feed_arrival_delays(scan_order_feed(spark, data_dir))


def merged_orders(order_log: DataFrame, feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Current version of every order after merging valid feed lines into the log.

    Returns (merged table, quarantined lines). A feed line competes on its order instant
    only, never on arrival, so the result is the same for any arrival order and for
    repeated merges of the same lines.
    """
    valid, bad = split_feed(feed)
    candidates = order_log.select(*ORDER_COLUMNS).unionByName(valid.select(*ORDER_COLUMNS))
    merged = cleaning.latest_per_key(cleaning.drop_missing(candidates))
    return merged, bad


def order_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge valid feed lines into the order log; keep the table and the quarantine.

    Both are named after the state of the log and the feed. A repeated run finds them and
    leaves them unchanged. They appear under that name only once they are complete.
    """
    state = hashlib.sha1("".join(table_version(spark, source_path(data_dir, t)) for t in ("order_log", "order_feed")).encode())
    lasting = work_path(spark, "tables", f"order_upsert-{state.hexdigest()[:12]}")
    if not path_exists(spark, lasting):
        merged, bad = merged_orders(_log(spark, data_dir), read_source(spark, data_dir, "order_feed"))
        made = fresh_work_path(spark, "order_upsert")
        write_table(bad, f"{made}/quarantine")
        write_table(merged, f"{made}/orders")
        publish(spark, made, lasting)
    return spark.read.parquet(f"{lasting}/orders")
