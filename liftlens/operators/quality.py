"""Data-quality reports over the raw exports and the cleaned orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlens.functions.time import instant_micros
from liftlens.operators.items import with_items_total

ARMS = ("target", "control")


def merchant_conflicts(merchants: DataFrame) -> DataFrame:
    """Restaurant ids listed with two or more distinct rows, with their price bands.

    ``merchants`` must hold distinct rows. Price bands are first reduced to distinct
    (id, price_range) pairs, so the per-id list is bounded by the distinct texts.
    """
    per_id = merchants.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.max(F.col("price_range").isNull()).alias("has_null_price_range"),
    ).filter(F.col("n_rows") >= 2)
    bands = (
        merchants.filter(F.col("price_range").isNotNull())
        .select("id", "price_range").distinct()
        .groupBy("id").agg(F.array_sort(F.collect_list("price_range")).alias("price_ranges"))
    )
    return per_id.join(bands, "id", "left").select(
        "id",
        F.col("n_rows").cast("bigint"),
        F.coalesce(F.col("price_ranges"), F.array().cast("array<string>")).alias("price_ranges"),
        "has_null_price_range",
    )


def assignment_conflicts(assignments: DataFrame, arms=ARMS) -> DataFrame:
    """Customers listed more than once or with a label other than the arm labels."""
    label = F.col("is_target")
    other = label.isNull() | ~label.isin(*arms)
    return (
        assignments.groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.max(other).alias("_other"),
            F.array_sort(F.collect_set(label)).alias("labels"),
            F.max(label.isNull()).alias("has_null"),
        )
        .filter((F.col("_n") >= 2) | F.col("_other"))
        .select("customer_id", "labels", "has_null")
    )


def referential_gaps(orders: DataFrame, merchants: DataFrame, assignments: DataFrame) -> DataFrame:
    """One row counting clean orders without a merchant, arm, week or item total.

    Lookups are semi-joins against distinct keys, so join repeats never inflate a count.
    """
    merchant_ids = merchants.select(F.col("id").alias("_mid"), F.lit(True).alias("_has_m")).distinct()
    customer_ids = assignments.select(F.col("customer_id").alias("_cid"), F.lit(True).alias("_has_a")).distinct()
    base = with_items_total(orders)
    flagged = (
        base.join(merchant_ids, base["merchant_id"] == merchant_ids["_mid"], "left")
        .join(customer_ids, base["customer_id"] == customer_ids["_cid"], "left")
    )
    return flagged.agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum(F.when(F.col("_has_m").isNull(), 1).otherwise(0)).cast("bigint").alias("no_merchant"),
        F.sum(F.when(F.col("_has_a").isNull(), 1).otherwise(0)).cast("bigint").alias("no_arm"),
        F.sum(F.when(instant_micros(F.col("order_created_at")).isNull(), 1).otherwise(0)).cast("bigint").alias("no_segment"),
        F.sum(F.when(F.col("items_tt").isNull(), 1).otherwise(0)).cast("bigint").alias("no_items"),
    )
