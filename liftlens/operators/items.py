"""Item lists of orders: exploded elements, per-order totals and a quality report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlens.functions.items import item_quantities, items_status, items_total


def exploded_items(orders: DataFrame) -> DataFrame:
    """One row per top-level element of each order's items array, position from 0."""
    return orders.select(
        "order_id", F.posexplode(item_quantities(F.col("items"))).alias("position", "quantity")
    ).select("order_id", F.col("position").cast("int"), "quantity")


def item_totals(exploded: DataFrame) -> DataFrame:
    """Sum of non-null element quantities per order id (NULL ids one group)."""
    return exploded.groupBy("order_id").agg(F.sum("quantity").alias("items_tt"))


def with_items_total(orders: DataFrame, out: str = "items_tt") -> DataFrame:
    """Per-order item total computed on the row itself, with no shuffle or self-join.

    Equal to joining :func:`item_totals` back by ``order_id`` when order ids are unique;
    the row with a NULL order id matches nothing in that join and gets NULL here too.
    """
    return orders.withColumn(out, F.when(F.col("order_id").isNotNull(), items_total(F.col("items"))))


def item_quality_report(orders: DataFrame) -> DataFrame:
    """Clean orders per item-list status: null, not_array, empty, no_quantity, ok."""
    return orders.groupBy(items_status(F.col("items")).alias("status")).agg(
        F.count(F.lit(1)).alias("n_orders")
    )
