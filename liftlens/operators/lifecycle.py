"""Weekly activity and lifecycle segmentation of customers.

A customer's weeks *with orders* are labelled from the gap since their previous active
week and that week's order count. The first active week is ``new``; a gap of one week is
``active engaged`` (previous week had at least ``engaged_min_orders`` orders) or
``active``; gaps of 2, 3 and 4+ weeks are ``early churn``, ``middle churn`` and
``late/lost churn``, so a churn label marks a customer who came back. Weeks without
orders get no row.

The window runs at customer-week grain (one row per customer and active week), so a
single customer can never hold more rows in one window partition than there are weeks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftlens.functions.time import instant_micros, week_start, weeks_between

SEGMENT_LABELS = [
    "new",
    "active engaged",
    "active",
    "early churn",
    "middle churn",
    "late/lost churn",
    "others",
]


def with_week(orders: DataFrame, time_col: str = "order_created_at", out: str = "week") -> DataFrame:
    """Add the UTC Monday date of each order's instant; NULL without an instant."""
    return orders.withColumn(out, week_start(instant_micros(F.col(time_col))))


def weekly_activity(orders: DataFrame, customer_col: str = "customer_id", order_col: str = "order_id") -> DataFrame:
    """Distinct orders per customer and week (NULL week included)."""
    return (
        with_week(orders)
        .groupBy("week", customer_col)
        .agg(F.count_distinct(F.col(order_col)).alias("orders_by_week"))
    )


def activity_gaps(activity: DataFrame, customer_col: str = "customer_id") -> DataFrame:
    """Previous active week, its order count and the gap in weeks, per customer week."""
    w = Window.partitionBy(customer_col).orderBy(F.col("week").asc_nulls_first())
    return (
        activity.withColumn("orders_last_week", F.lag("orders_by_week").over(w))
        .withColumn("previous_order", F.lag("week").over(w))
        .withColumn("week_diff", weeks_between(F.col("week"), F.col("previous_order")))
        .select("week", customer_col, "orders_by_week", "orders_last_week", "previous_order", "week_diff")
    )


def segment_label(orders_last_week, week_diff, engaged_min_orders: int = 3):
    """The lifecycle label: the first rule that holds wins."""
    return (
        F.when(orders_last_week.isNull(), F.lit("new"))
        .when((week_diff == 1) & (orders_last_week >= engaged_min_orders), F.lit("active engaged"))
        .when((week_diff == 1) & orders_last_week.isin(1, 2), F.lit("active"))
        .when(week_diff == 2, F.lit("early churn"))
        .when(week_diff == 3, F.lit("middle churn"))
        .when(week_diff >= 4, F.lit("late/lost churn"))
        .otherwise(F.lit("others"))
    )


def lifecycle_segments(orders: DataFrame, engaged_min_orders: int = 3) -> DataFrame:
    """Customer-week lifecycle table: activity, gaps and ``customer_categorization``."""
    gaps = activity_gaps(weekly_activity(orders))
    return gaps.withColumn(
        "customer_categorization",
        segment_label(F.col("orders_last_week"), F.col("week_diff"), engaged_min_orders),
    )


def weekly_frequency(orders: DataFrame) -> DataFrame:
    """Distinct orders per distinct ordering customer per week, rounded half up to 0.1.

    Orders must be unique by ``order_id`` (as cleaned orders are), so each order falls in
    exactly one customer week and the weekly counts are sums over the customer-week
    activity table. The ratio is rounded exactly in integers: floor((20 a + b) / (2 b)) / 10.
    """
    return weekly_frequency_of_activity(weekly_activity(orders))


def weekly_frequency_of_activity(activity: DataFrame) -> DataFrame:
    """:func:`weekly_frequency` from a customer-week activity table."""
    per_week = activity.groupBy("week").agg(
        F.sum("orders_by_week").alias("n_orders"),
        F.count("customer_id").alias("n_customers"),
    )
    a = F.col("n_orders").cast("bigint")
    b = F.col("n_customers").cast("bigint")
    freq = F.when(b > 0, F.floor((F.lit(20) * a + b) / (F.lit(2) * b)) / F.lit(10.0))
    return per_week.select("week", freq.cast("double").alias("freq"))


def approx_weekly_frequency(orders: DataFrame, lg_nom_entries: int = 14) -> DataFrame:
    """Weekly orders per customer from Theta sketches of the distinct ids.

    A Theta sketch with 2^``lg_nom_entries`` nominal entries is exact while a week has
    fewer distinct ids than that, and beyond it has a relative standard error of about
    2^(-lg_nom_entries / 2) (0.8% at 14), so both counts are within 2% for far more than
    95% of weeks. Sketches merge on the map side: the shuffle carries one small sketch per
    week and task instead of the ids.
    """
    weekly = with_week(orders).groupBy("week").agg(
        F.call_function("theta_sketch_agg", F.col("order_id"), F.lit(lg_nom_entries)).alias("_o"),
        F.call_function("theta_sketch_agg", F.col("customer_id"), F.lit(lg_nom_entries)).alias("_c"),
    )
    n_orders = F.call_function("theta_sketch_estimate", F.col("_o")).cast("bigint")
    n_customers = F.call_function("theta_sketch_estimate", F.col("_c")).cast("bigint")
    return weekly.select(
        "week",
        n_orders.alias("n_orders_est"),
        n_customers.alias("n_customers_est"),
        F.try_divide(n_orders.cast("double"), n_customers.cast("double")).alias("freq"),
    )
