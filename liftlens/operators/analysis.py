"""Follow-up analyses of the test: weekly mixes, retention, customer profiles and reports.

Counting distinct orders or customers is done in nested partial aggregations instead of
several distinct aggregates at once: cleaned orders are unique by ``order_id``, so each
order belongs to one customer and one week, and counts at a finer grain add up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftlens.functions.time import instant_micros
from liftlens.functions.text import int_text
from liftlens.operators.joins import join_null_safe
from liftlens.operators.metrics import customer_sums, metrics_from_sums, order_level, running_sums
from liftlens.operators.ttest import segmented_t_test

ARMS = ("target", "control")


def latest_week(df: DataFrame, col: str = "week"):
    """Scalar subquery: the latest non-null week of ``df`` (evaluated once, JVM-side)."""
    return df.select(F.max(col)).scalar()


def segment_mix_by_week(segments: DataFrame) -> DataFrame:
    """Customers per lifecycle segment and week."""
    return segments.groupBy("week", "customer_categorization").agg(
        F.count(F.lit(1)).alias("n_customers")
    )


def segment_transitions(segments: DataFrame) -> DataFrame:
    """Counts of label pairs between consecutive active weeks of a customer."""
    w = Window.partitionBy("customer_id").orderBy(F.col("week").asc_nulls_first())
    pairs = segments.select(
        F.lag("customer_categorization").over(w).alias("from_segment"),
        F.col("customer_categorization").alias("to_segment"),
        F.lag(F.lit(1)).over(w).alias("_has_prev"),
    ).filter(F.col("_has_prev").isNotNull())
    return pairs.groupBy("from_segment", "to_segment").agg(F.count(F.lit(1)).alias("n"))


def weekly_segment_arm_totals(enriched_with_week: DataFrame) -> DataFrame:
    """Weekly orders, customers, GMV and items per segment and arm."""
    keys = ["week", "customer_categorization", "is_target"]
    per_customer = enriched_with_week.groupBy(*keys, "customer_id").agg(
        F.count_distinct("order_id").alias("_orders"),
        F.sum("order_total_amount").alias("_gmv"),
        F.sum("items_tt").alias("_items"),
    )
    return per_customer.groupBy(*keys).agg(
        F.sum("_orders").cast("bigint").alias("n_orders"),
        F.count("customer_id").alias("n_customers"),
        F.sum("_gmv").alias("gmv"),
        F.sum("_items").alias("items"),
    )


def merchant_arm_totals(enriched: DataFrame) -> DataFrame:
    """Orders, customers and GMV per restaurant and arm (join repeats count in GMV only)."""
    per_customer = enriched.groupBy("merchant_id", "is_target", "customer_id").agg(
        F.count_distinct("order_id").alias("_orders"),
        F.sum("order_total_amount").alias("_gmv"),
    )
    return per_customer.groupBy("merchant_id", "is_target").agg(
        F.sum("_orders").cast("bigint").alias("n_orders"),
        F.count("customer_id").alias("n_customers"),
        F.sum("_gmv").alias("gmv"),
    )


def price_band_mix_by_arm(enriched: DataFrame) -> DataFrame:
    """Distinct orders per price band, segment and arm."""
    return enriched.groupBy(
        "customer_categorization", "is_target", int_text(F.col("price_range")).alias("band")
    ).agg(F.count_distinct("order_id").alias("n_orders"))


def cap_exceedances(metrics: DataFrame, views=(("new", 100.0), ("active", 500.0)), arms=ARMS) -> DataFrame:
    """Customers per view and arm, how many lie above the view's GMV cap, and the largest GMV."""
    cap = None
    for seg, limit in views:
        cap = (F.when(F.col("customer_categorization") == seg, F.lit(float(limit))) if cap is None
               else cap.when(F.col("customer_categorization") == seg, F.lit(float(limit))))
    rows = metrics.withColumn("cap", cap).filter(
        F.col("cap").isNotNull() & F.col("is_target").isin(*arms) & F.col("gmv_per_user").isNotNull()
    )
    return rows.groupBy("customer_categorization", "is_target", "cap").agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.sum(F.when(F.col("gmv_per_user") > F.col("cap"), 1).otherwise(0)).cast("bigint").alias("n_above"),
        F.max("gmv_per_user").alias("max_gmv"),
    )


def assignment_balance(assignments: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers per assignment label, how many ordered, and their clean order rows."""
    per_customer = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n"))
    joined = assignments.join(per_customer, "customer_id", "left")
    return joined.groupBy("is_target").agg(
        F.count_distinct("customer_id").alias("n_assigned"),
        F.count_distinct(F.when(F.col("_n") > 0, F.col("customer_id"))).alias("n_ordering"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_orders"),
    )


def _armed_activity(activity: DataFrame, assignments: DataFrame, arms=ARMS) -> DataFrame:
    weeks = activity.filter(F.col("week").isNotNull()).select("customer_id", "week").distinct()
    ab = assignments.filter(F.col("is_target").isin(*arms)).select("customer_id", "is_target").distinct()
    return weeks.join(ab, "customer_id")


def weekly_retention_by_arm(activity: DataFrame, assignments: DataFrame, arms=ARMS) -> DataFrame:
    """Share of a week's ordering customers per arm who order again the following week."""
    armed = _armed_activity(activity, assignments, arms)
    nxt = activity.filter(F.col("week").isNotNull()).select(
        F.col("customer_id").alias("_c"), F.date_sub(F.col("week"), 7).alias("_prev_week")
    ).distinct().withColumn("_back", F.lit(True))
    last = latest_week(activity)
    flagged = armed.filter(F.col("week") < last).join(
        nxt, (armed["customer_id"] == nxt["_c"]) & (armed["week"] == nxt["_prev_week"]), "left"
    )
    return flagged.groupBy("week", "is_target").agg(
        F.count(F.lit(1)).alias("n_active"),
        F.sum(F.when(F.col("_back"), 1).otherwise(0)).cast("bigint").alias("n_retained"),
    ).withColumn("retention_rate", F.col("n_retained") / F.col("n_active"))


def cohort_retention_matrix(activity: DataFrame, assignments: DataFrame, arms=ARMS) -> DataFrame:
    """Customers by first active week and weeks since, per arm (the retention triangle)."""
    weeks = activity.filter(F.col("week").isNotNull()).select("customer_id", "week").distinct()
    w = Window.partitionBy("customer_id")
    cohorts = weeks.withColumn("cohort_week", F.min("week").over(w)).withColumn(
        "weeks_since", (F.datediff("week", "cohort_week") / 7).cast("int")
    )
    ab = assignments.filter(F.col("is_target").isin(*arms)).select("customer_id", "is_target").distinct()
    return cohorts.join(ab, "customer_id").groupBy("cohort_week", "is_target", "weeks_since").agg(
        F.count(F.lit(1)).alias("n_customers")
    )


def customer_lifetime_summary(orders: DataFrame, segments: DataFrame) -> DataFrame:
    """One profile row per ordering customer."""
    profile = segments.groupBy("customer_id").agg(
        F.min("week").alias("first_week"),
        F.max("week").alias("last_week"),
        F.count("week").alias("active_weeks"),
        F.sum("orders_by_week").cast("bigint").alias("n_orders"),
        F.array_sort(F.collect_set("customer_categorization")).alias("segments"),
    )
    gmv = orders.groupBy("customer_id").agg(F.sum("order_total_amount").alias("gmv"))
    return profile.join(gmv, "customer_id", "left").select(
        "customer_id", "first_week", "last_week", "active_weeks", "n_orders", "gmv", "segments"
    )


def churn_watchlist(activity: DataFrame) -> DataFrame:
    """Customers absent from the latest week, weeks since their last active week, and the
    churn label a return next week would get."""
    last = latest_week(activity)
    per_customer = activity.filter(F.col("week").isNotNull()).groupBy("customer_id").agg(
        F.max("week").alias("last_active_week")
    )
    gone = per_customer.filter(F.col("last_active_week") < last).withColumn(
        "weeks_since", (F.datediff(last, F.col("last_active_week")) / 7).cast("bigint")
    )
    gap = F.col("weeks_since") + 1
    label = (
        F.when(gap == 2, F.lit("early churn"))
        .when(gap == 3, F.lit("middle churn"))
        .when(gap >= 4, F.lit("late/lost churn"))
    )
    return gone.select("customer_id", "last_active_week", "weeks_since", label.alias("segment_on_return"))


def stratified_assignment(segments: DataFrame, seed: int = 20250303, buckets: int = 1024,
                          arms=ARMS) -> DataFrame:
    """Assign the latest week's customers to two arms, balanced within each segment.

    Customers are ordered by a seeded hash of their id (independent of metrics and row
    order) and alternate between arms in that order. The global rank inside a segment is
    computed without a per-segment sort: customers fall into hash buckets, bucket sizes
    give each bucket's offset (a table of at most segments x ``buckets`` rows), and a
    window ranks customers only inside their (segment, bucket). A segment holding most
    customers is therefore still spread over ``buckets`` window partitions. The offsets
    (at most segments x ``buckets`` rows) are broadcast to the customers.
    """
    last = latest_week(segments)
    current = segments.filter(F.col("week") == last).select("customer_id", "customer_categorization").distinct()
    h = F.xxhash64(F.lit(seed), F.col("customer_id"))
    keyed = current.withColumn("_h", h).withColumn("_b", F.pmod(F.col("_h"), F.lit(buckets)))
    sizes = keyed.groupBy("customer_categorization", "_b").agg(F.count(F.lit(1)).alias("_size"))
    ow = Window.partitionBy("customer_categorization").orderBy("_b").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(ow), F.lit(0)))
    local = Window.partitionBy("customer_categorization", "_b").orderBy("_h", "customer_id")
    ranked = join_null_safe(keyed, offsets.select("customer_categorization", "_b", "_offset"),
                            ["customer_categorization", "_b"], broadcast_right=True)
    ranked = ranked.withColumn("_rank", F.col("_offset") + F.row_number().over(local) - 1)
    arm = F.when(F.pmod(F.col("_rank"), F.lit(2)) == 0, F.lit(arms[0])).otherwise(F.lit(arms[1]))
    return ranked.select("customer_id", "customer_categorization", arm.alias("is_target"))


def feed_arrival_delays(parsed_feed: DataFrame, late_seconds: int = 86_400) -> DataFrame:
    """Per UTC arrival date: lines, lines later than a day, and the largest delay."""
    arrived = F.unix_micros(F.col("arrived_at"))
    delay_us = arrived - instant_micros(F.col("order_created_at"))
    day = F.date_from_unix_date(F.floor(arrived / F.lit(86_400_000_000)).cast("int"))
    return parsed_feed.groupBy(day.alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.when(delay_us > F.lit(late_seconds * 1_000_000), 1).otherwise(0)).cast("bigint").alias("n_late"),
        F.floor(F.max(delay_us) / F.lit(1_000_000)).cast("bigint").alias("max_delay_seconds"),
    )


def cumulative_weekly_readout(enriched_with_week: DataFrame, weeks: DataFrame) -> DataFrame:
    """The segmented t-test as of the end of each week in ``weeks``."""
    return segmented_t_test(cumulative_metrics(enriched_with_week, weeks), ["as_of_week", "customer_categorization"])


def cumulative_metrics(enriched_with_week: DataFrame, weeks: DataFrame) -> DataFrame:
    """Customer metrics as of the end of each week W in ``weeks``, keyed by ``as_of_week`` too.

    Orders are rolled up to customer weeks first, and each customer week gets the metrics of
    all orders so far. These hold until the customer's next week with orders, so the row is
    copied to the weeks of ``weeks`` from its own to before that one (``weeks`` has one per
    calendar week with orders, held in one array). Copies come last: none is sorted or
    shuffled, and a test over them needs memory for its groups alone.
    """
    by = ["customer_categorization"]
    orders = order_level(enriched_with_week.filter(F.col("week").isNotNull()), [*by, "week"])
    sums = running_sums(customer_sums(orders, [*by, "week"]), by, "week")
    metrics = metrics_from_sums(sums, [*by, "week", "next_week"])
    all_weeks = weeks.filter(F.col("week").isNotNull()).agg(F.collect_set("week")).scalar()
    holds = F.filter("_weeks", lambda w: (w >= F.col("week")) & F.coalesce(w < F.col("next_week"), F.lit(True)))
    return metrics.withColumn("_weeks", all_weeks).withColumn("as_of_week", F.explode(holds)).drop("week", "next_week", "_weeks")


def approx_metric_quantiles(long: DataFrame, accuracy: int = 10_000, arms=ARMS) -> DataFrame:
    """Approximate median, 90th and 99th percentile per segment, arm and metric."""
    rows = long.filter(F.col("is_target").isin(*arms) & F.col("value").isNotNull() & ~F.isnan("value"))
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("customer_categorization", "is_target", "metric").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    ).select(
        "customer_categorization", "is_target", "metric", "n",
        F.col("_q")[0].alias("q50"), F.col("_q")[1].alias("q90"), F.col("_q")[2].alias("q99"),
    )
