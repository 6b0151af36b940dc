"""The experiment readout and the views built on it, as compositions of operators.

These functions take the raw inputs as DataFrames (order rows, assignment archives,
merchant rows) and return lazy plans. Nothing is cached implicitly; when one plan reuses
a subtree (customer metrics feed both the t-test and the density curves), Spark reuses
its shuffle output inside the same query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftlens.operators.cleaning import AMOUNT_COLUMNS, clean_orders
from liftlens.operators.density import approx_kernel_density, kernel_density
from liftlens.operators.enrich import enrich_orders
from liftlens.operators.lifecycle import lifecycle_segments
from liftlens.operators.metrics import customer_metrics, metrics_long
from liftlens.operators.ttest import flag_lift, lookup_results, segmented_t_test
from liftlens.sources.archives import scan_archive_rows
from liftlens.sources.files import load_datasets, register_views

# The two distribution views of the readout: segment and GMV-per-user cap.
DISTRIBUTION_VIEWS = (("new", 100.0), ("active", 500.0))
ARMS = ("target", "control")


def distinct_rows(df: DataFrame) -> DataFrame:
    """Whole-row distinct, NULLs equal to NULLs."""
    return df.distinct()


def assignment_rows(assignments: DataFrame) -> DataFrame:
    """Distinct (customer, arm) rows from archives, or from rows that are already unpacked."""
    return scan_archive_rows(assignments) if "content" in assignments.columns else distinct_rows(assignments)


def prepared_inputs(order_log: DataFrame, archives: DataFrame, merchants: DataFrame,
                    extra_columns: tuple[str, ...] = ()):
    """Cleaned orders, lifecycle segments, assignments and distinct merchants."""
    orders = clean_orders(order_log, extra_columns=extra_columns)
    segments = lifecycle_segments(orders.select("customer_id", "items", "merchant_id",
                                                "order_created_at", "order_id", "order_total_amount"))
    assignments = assignment_rows(archives)
    return orders, segments, assignments, distinct_rows(merchants)


def enriched_orders(order_log: DataFrame, archives: DataFrame, merchants: DataFrame,
                    extra_columns: tuple[str, ...] = (), keep_week: bool = False) -> DataFrame:
    orders, segments, assignments, merch = prepared_inputs(order_log, archives, merchants, extra_columns)
    return enrich_orders(orders, segments, assignments, merch, keep_week=keep_week)


def customer_metrics_of(order_log: DataFrame, archives: DataFrame, merchants: DataFrame) -> DataFrame:
    return customer_metrics(enriched_orders(order_log, archives, merchants))


def gmv_per_user_of(order_log: DataFrame, archives: DataFrame, merchants: DataFrame) -> DataFrame:
    """The customer metrics' ``gmv_per_user`` alone, without reading the item lists."""
    orders = clean_orders(order_log, columns=AMOUNT_COLUMNS)
    enriched = enrich_orders(orders, lifecycle_segments(orders), assignment_rows(archives), distinct_rows(merchants))
    return customer_metrics(enriched).select("customer_categorization", "is_target", "customer_id", "gmv_per_user")


def readout_from_metrics(metrics: DataFrame, alpha: float = 0.05) -> DataFrame:
    return flag_lift(segmented_t_test(metrics), alpha)


def experiment_readout(order_log: DataFrame, archives: DataFrame, merchants: DataFrame,
                       alpha: float = 0.05) -> DataFrame:
    """Per segment and metric: arm sizes, means, pooled t-test and lift flags."""
    return readout_from_metrics(customer_metrics_of(order_log, archives, merchants), alpha)


def readout_of_exports(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The readout straight from the export files ``order``, ``restaurant``, ``consumer`` and
    ``ab_test_ref``, in any format that their suffixes name.

    Registers them as views of those names, ``order`` cleaned.
    """
    tables = load_datasets(spark, paths)
    register_views({**tables, "order": clean_orders(tables["order"])})
    return experiment_readout(tables["order"], tables["ab_test_ref"], tables["restaurant"])


def cohort_slice(metrics: DataFrame, views=DISTRIBUTION_VIEWS, arms=ARMS) -> DataFrame:
    """GMV per user of each view's segment and arm at or below the view's cap."""
    cond = None
    for seg, cap in views:
        c = (F.col("customer_categorization") == seg) & (F.col("gmv_per_user") <= F.lit(cap))
        cond = c if cond is None else cond | c
    return metrics.filter(F.col("is_target").isin(*arms) & cond).select(
        "customer_categorization", "is_target", "customer_id", "gmv_per_user"
    )


def cohort_density(metrics: DataFrame, approximate: bool = False, views=DISTRIBUTION_VIEWS) -> DataFrame:
    fn = approx_kernel_density if approximate else kernel_density
    return fn(cohort_slice(metrics, views), ["customer_categorization", "is_target"], "gmv_per_user")


def distribution_comparison(metrics: DataFrame, views=DISTRIBUTION_VIEWS) -> DataFrame:
    """Capped density curves per arm beside the uncapped readout for GMV per user."""
    readout = segmented_t_test(metrics, metric_names=["gmv_per_user"])
    lookups = lookup_results(readout, [(seg, "gmv_per_user") for seg, _ in views]).select(
        F.col("customer_categorization").alias("_seg"),
        "mean_target", "mean_control", "t_statistic", "p_value",
    )
    cap = None
    for seg, limit in views:
        cap = (F.when(F.col("customer_categorization") == seg, F.lit(float(limit))) if cap is None
               else cap.when(F.col("customer_categorization") == seg, F.lit(float(limit))))
    curves = cohort_density(metrics, views=views).withColumn("cap", cap)
    caption = F.when(
        F.col("t_statistic").isNotNull() & F.col("p_value").isNotNull(),
        F.format_string("t = %.2f, p = %.4f", F.col("t_statistic"), F.col("p_value")),
    )
    joined = curves.join(F.broadcast(lookups), curves["customer_categorization"] == lookups["_seg"], "left")
    return joined.select(
        "customer_categorization", "cap", "is_target", "point", "x", "density",
        "mean_target", "mean_control", "t_statistic", "p_value", caption.alias("caption"),
    )


def density_all_groups(metrics: DataFrame, arms=ARMS) -> DataFrame:
    """Uncapped density curves for every segment, metric and arm."""
    long = metrics_long(metrics).filter(F.col("is_target").isin(*arms))
    return kernel_density(long, ["customer_categorization", "metric", "is_target"], "value")
