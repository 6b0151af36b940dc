"""Order enrichment: segment at order time, experiment arm, item total and price band.

All joins are left outer from the cleaned orders, so an order is never lost; a side
without a match contributes one NULL. Repeated assignment or merchant rows repeat the
order (distinct-row semantics of the raw exports), which the metrics then count once in
distinct counts and again in sums.

Join strategy: the merchant dimension is broadcast only when its estimated size is under
a limit; everything else is left to Spark's planner, where adaptive execution converts a
shuffle join to a broadcast once a side is measured small and splits skewed keys such as
a merchant holding a tenth of all orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlens.operators.items import with_items_total
from liftlens.operators.joins import broadcast_if_small
from liftlens.operators.lifecycle import with_week


def attach_segment(orders: DataFrame, segments: DataFrame, keep_week: bool = False) -> DataFrame:
    """Add ``customer_categorization`` of the customer's lifecycle row for the order week."""
    seg = segments.select(
        F.col("customer_id").alias("_seg_customer"),
        F.col("week").alias("_seg_week"),
        "customer_categorization",
    )
    w = with_week(orders, out="_order_week")
    joined = w.join(
        seg,
        (w["customer_id"] == seg["_seg_customer"]) & (w["_order_week"] == seg["_seg_week"]),
        "left",
    ).drop("_seg_customer", "_seg_week")
    if keep_week:
        return joined.withColumnRenamed("_order_week", "week")
    return joined.drop("_order_week")


def attach_arm(orders: DataFrame, assignments: DataFrame, max_broadcast_bytes: int | None = None) -> DataFrame:
    """Add ``is_target``; a customer listed in both arms gives two rows per order."""
    ab = assignments.select(F.col("customer_id").alias("_ab_customer"), "is_target")
    if max_broadcast_bytes:
        ab = broadcast_if_small(ab, max_broadcast_bytes)
    return orders.join(ab, orders["customer_id"] == ab["_ab_customer"], "left").drop("_ab_customer")


def attach_merchant(orders: DataFrame, merchants: DataFrame, max_broadcast_bytes: int = 64 << 20) -> DataFrame:
    """Add ``price_range`` of every distinct merchant row with ``id == merchant_id``.

    ``merchants`` must already hold distinct rows; it is not made unique by id.
    """
    m = merchants.select(F.col("id").alias("_m_id"), "price_range")
    m = broadcast_if_small(m, max_broadcast_bytes)
    return orders.join(m, orders["merchant_id"] == m["_m_id"], "left").drop("_m_id")


def enrich_orders(
    orders: DataFrame,
    segments: DataFrame,
    assignments: DataFrame,
    merchants: DataFrame,
    keep_week: bool = False,
) -> DataFrame:
    """Cleaned orders with segment, arm, item total and price band attached.

    Orders may bring their item totals as ``items_tt``; those without these or item lists get null.
    """
    if "items_tt" in orders.columns:
        with_items = orders
    else:
        with_items = with_items_total(orders) if "items" in orders.columns else orders.withColumn("items_tt", F.lit(None).cast("double"))
    seg = attach_segment(with_items, segments, keep_week=keep_week)
    armed = attach_arm(seg, assignments)
    enriched = attach_merchant(armed, merchants)
    base = [c for c in orders.columns if c != "items_tt"]
    extra = ["week"] if keep_week else []
    return enriched.select(*base, "customer_categorization", "is_target", "items_tt", "price_range", *extra)
