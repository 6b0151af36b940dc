"""Per-customer experiment metrics within each segment and arm.

For a group (segment, arm, customer) with A the sum of order amounts over its rows and D
its distinct non-null orders:

* ``gmv_per_user`` = A / distinct customers (1 at this grain), 5 decimals
* ``aov`` = A / D, 5 decimals
* ``freq`` = D
* ``items_per_order`` = sum of item totals / D, 5 decimals (orders without items stay in D)
* ``freq_low_price_range`` / ``freq_high_price_range`` = distinct orders at bands 1-3 / 4-5

Sums run over rows, so an order repeated by the joins counts again in sums but once in
counts. Amounts and item totals are summed as ``decimal(38, 12)`` (each double taken at
its shortest decimal text), so the sums are exact, the ratios are rounded on their exact
value, and no result depends on the order in which partitions are added up. Instead of four distinct aggregates (which Spark plans with an ``Expand`` that
multiplies every row), the metrics are computed in two partial aggregations: per order,
then per customer. Both combine on the map side before their shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftlens.functions.stats import half_up
from liftlens.functions.text import int_text

METRICS = [
    "gmv_per_user",
    "aov",
    "freq",
    "items_per_order",
    "freq_low_price_range",
    "freq_high_price_range",
]

LOW_BANDS = (1, 2, 3)
HIGH_BANDS = (4, 5)


# Exact type of summed amounts and item totals, and the size up to which values use it.
EXACT = "decimal(38,12)"
EXACT_BELOW = 1e20


def _sums(value: Column, name: str) -> list[Column]:
    """Exact sum of ``value``, its plain double sum, and whether a value was too large for the
    exact one."""
    fits = F.abs(value) < EXACT_BELOW
    return [F.sum(F.when(fits, value.cast(EXACT))).alias(name), F.sum(value.cast("double")).alias(f"{name}_double"),
            F.max(~fits).alias(f"{name}_wide")]


def _resummed(name: str, new: str) -> list[Column]:
    return [F.sum(name).alias(new), F.sum(f"{name}_double").alias(f"{new}_double"), F.max(f"{name}_wide").alias(f"{new}_wide")]


def order_level(enriched: DataFrame, by: list[str], arm_col: str = "is_target",
                low_bands=LOW_BANDS, high_bands=HIGH_BANDS) -> DataFrame:
    """First phase: one row per group key and order id with row sums and band flags."""
    band = int_text(F.col("price_range"))
    keys = [*by, arm_col, "customer_id", "order_id"]
    return enriched.groupBy(*keys).agg(
        *_sums(F.col("order_total_amount"), "_amount"),
        *_sums(F.col("items_tt"), "_items"),
        F.max(band.isin(*low_bands)).alias("_low"),
        F.max(band.isin(*high_bands)).alias("_high"),
    )


def customer_sums(orders: DataFrame, by: list[str], arm_col: str = "is_target") -> DataFrame:
    """Sums and order counts per group key and customer from order-level rows."""
    has_order = F.col("order_id").isNotNull()
    return orders.groupBy(*by, arm_col, "customer_id").agg(
        *_resummed("_amount", "_a"),
        F.count("order_id").alias("freq"),
        *_resummed("_items", "_i"),
        F.sum(F.when(has_order & F.coalesce(F.col("_low"), F.lit(False)), 1).otherwise(0)).alias("freq_low_price_range"),
        F.sum(F.when(has_order & F.coalesce(F.col("_high"), F.lit(False)), 1).otherwise(0)).alias("freq_high_price_range"),
    )


def add_up_sums(sums: DataFrame, by: list[str], arm_col: str = "is_target") -> DataFrame:
    """Customer sums of parts that share no order, such as weeks, added up per group key."""
    counts = ["freq", "freq_low_price_range", "freq_high_price_range"]
    return sums.groupBy(*by, arm_col, "customer_id").agg(
        *_resummed("_a", "_a"), *_resummed("_i", "_i"), *[F.sum(c).alias(c) for c in counts])


def running_sums(sums: DataFrame, by: list[str], order: str, arm_col: str = "is_target") -> DataFrame:
    """Customer sums of parts that share no order, such as weeks, each with those of the
    customer's earlier parts added. ``next_<order>`` is where the customer's next part begins."""
    parts = Window.partitionBy(*by, arm_col, "customer_id").orderBy(order)
    so_far = parts.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    added = ["_a", "_a_double", "_i", "_i_double", "freq", "freq_low_price_range", "freq_high_price_range"]
    return sums.select(
        *by, arm_col, "customer_id", order, F.lead(order).over(parts).alias(f"next_{order}"),
        *[F.sum(c).over(so_far).alias(c) for c in added], *[F.max(c).over(so_far).alias(c) for c in ("_a_wide", "_i_wide")])


def metrics_from_orders(orders: DataFrame, by: list[str], arm_col: str = "is_target", scale: int = 5) -> DataFrame:
    """Second phase: the six metrics per group key and customer from order-level rows."""
    return metrics_from_sums(customer_sums(orders, by, arm_col), by, arm_col, scale)


def metrics_from_sums(agg: DataFrame, by: list[str], arm_col: str = "is_target", scale: int = 5) -> DataFrame:
    """The six metrics from customer sums. Sums are exact unless a value of 1e20 or more takes
    part, whose customers get double sums instead."""
    n_customers = F.when(F.col("customer_id").isNotNull(), F.lit(1).cast("decimal(20,0)"))
    d = F.when(F.col("freq") > 0, F.col("freq").cast("decimal(20,0)"))

    def ratio(num: str, den):
        exact = half_up(F.try_divide(F.col(num), den), scale).cast("double")
        return F.when(F.col(f"{num}_wide"), half_up(F.col(f"{num}_double") / den.cast("double"), scale)).otherwise(exact)

    return agg.select(
        *by,
        arm_col,
        "customer_id",
        ratio("_a", n_customers).alias("gmv_per_user"),
        ratio("_a", d).alias("aov"),
        F.col("freq").cast("bigint").alias("freq"),
        ratio("_i", d).alias("items_per_order"),
        F.col("freq_low_price_range").cast("bigint").alias("freq_low_price_range"),
        F.col("freq_high_price_range").cast("bigint").alias("freq_high_price_range"),
    )


def customer_metrics(enriched: DataFrame, by: list[str] | None = None, arm_col: str = "is_target") -> DataFrame:
    """Six metrics per (segment columns ``by``, arm, customer); NULLs form groups."""
    by = ["customer_categorization"] if by is None else list(by)
    return metrics_from_orders(order_level(enriched, by, arm_col), by, arm_col)


def metrics_long(metrics: DataFrame, by: list[str] | None = None, arm_col: str = "is_target",
                 metric_names: list[str] = METRICS) -> DataFrame:
    """Long form: one row per customer row and metric, ``value`` as a double (NULLs kept)."""
    by = ["customer_categorization"] if by is None else list(by)
    cast = metrics.select(*by, arm_col, "customer_id", *[F.col(m).cast("double").alias(m) for m in metric_names])
    return cast.unpivot([*by, arm_col, "customer_id"], metric_names, "metric", "value")
