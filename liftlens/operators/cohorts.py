"""Analyses by the week a customer was first seen, and targets for loyalty offers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlens.functions.stats import normal_two_sided_p
from liftlens.functions.time import instant_ts
from liftlens.operators.analysis import cohort_retention_matrix
from liftlens.operators.metrics import add_up_sums, customer_sums, metrics_from_sums, order_level
from liftlens.operators.ttest import segmented_t_test

ACTIVE_SEGMENTS = ("active", "active engaged")


def first_week_readout(enriched_with_week: DataFrame, activity: DataFrame) -> DataFrame:
    """The t-test per first week of the customers, over that week (``first``), the weeks after
    it (``later``) and both (``all``).

    An effect that only shows in the first week is novelty. Orders without a week are left
    out. Both periods are added up from one pass over the orders.
    """
    first = activity.filter(F.col("week").isNotNull()).groupBy("customer_id").agg(F.min("week").alias("cohort_week"))
    rows = enriched_with_week.filter(F.col("week").isNotNull()).join(first, "customer_id")
    by = ["cohort_week", "period"]
    period = F.when(F.col("week") == F.col("cohort_week"), "first").otherwise("later")
    parts = customer_sums(order_level(rows.withColumn("period", period), by), by)
    both = parts.withColumn("period", F.explode(F.array(F.col("period"), F.lit("all"))))
    return segmented_t_test(metrics_from_sums(add_up_sums(both, by), by), by)


def retention_curve_test(activity: DataFrame, assignments: DataFrame, least_share: float = 0.1) -> DataFrame:
    """Share of each arm that orders again 1, 2, ... weeks after its first week, with a
    two-proportion z-test.

    The curve ends at the latest week with at least ``least_share`` of the busiest week's
    customers, so a few mistyped dates do not stretch it. ``activity`` is read several times.
    """
    per_week = activity.filter(F.col("week").isNotNull()).groupBy("week").agg(F.countDistinct("customer_id").alias("n"))
    last = per_week.filter(F.col("n") >= least_share * per_week.agg(F.max("n")).scalar()).agg(F.max("week")).scalar()
    matrix = cohort_retention_matrix(activity, assignments).withColumn("_end", last)
    weeks = (F.datediff("_end", "cohort_week") / 7).cast("int")
    sizes = matrix.filter((F.col("weeks_since") == 0) & (weeks >= 1)).select(
        "is_target", F.explode(F.sequence(F.lit(1), weeks)).alias("weeks_since"), F.col("n_customers").alias("n"), F.lit(0).alias("retained"))
    back = matrix.filter((F.col("weeks_since") >= 1) & (F.col("weeks_since") <= weeks)).select(
        "is_target", "weeks_since", F.lit(0).alias("n"), F.col("n_customers").alias("retained"))

    def total(column: str, arm: str):
        return F.sum(F.when(F.col("is_target") == arm, F.col(column)).otherwise(0)).cast("long").alias(f"{column}_{arm}")

    curve = sizes.unionByName(back).groupBy("weeks_since").agg(*[total(c, arm) for c in ("n", "retained") for arm in ("target", "control")])
    rates = curve.withColumns({f"rate_{arm}": F.try_divide(f"retained_{arm}", f"n_{arm}") for arm in ("target", "control")})
    share = (F.col("retained_target") + F.col("retained_control")) / (F.col("n_target") + F.col("n_control"))
    error = F.sqrt(share * (1 - share) * (F.try_divide(F.lit(1), F.col("n_target")) + F.try_divide(F.lit(1), F.col("n_control"))))
    tested = rates.withColumn("z_statistic", F.try_divide(F.col("rate_target") - F.col("rate_control"), error))
    return tested.withColumn("p_value", normal_two_sided_p(F.col("z_statistic")))


def loyalty_offer_targets(orders: DataFrame, segments: DataFrame) -> DataFrame:
    """Favourite restaurant and usual ordering hour of every customer whose latest segment is
    an active one.

    ``orders`` carries ``merchant_timezone``; the hour is the restaurant's local one. Orders
    without an id do not count, nor for the hour those without an instant or a known zone
    name. Ties go to the smallest restaurant id and the earliest hour.
    """
    latest = segments.filter(F.col("week").isNotNull()).groupBy("customer_id").agg(
        F.max_by("customer_categorization", "week").alias("customer_categorization"))
    active = latest.filter(F.col("customer_categorization").isin(*ACTIVE_SEGMENTS))
    zones = [str(z) for z in orders.sparkSession.sparkContext._jvm.java.time.ZoneId.getAvailableZoneIds()]
    zone = F.when(F.col("merchant_timezone").isin([z for z in zones if not z.startswith("SystemV/")]), F.col("merchant_timezone"))
    local = F.unix_micros(F.from_utc_timestamp(instant_ts(F.col("order_created_at")), zone))
    counted = orders.filter(F.col("order_id").isNotNull()).select(
        "customer_id", F.col("merchant_id").alias("merchant"), F.pmod(F.floor(local / 3_600_000_000), F.lit(24)).cast("int").alias("hour"))

    def most(column: str, name: str, number: str) -> DataFrame:
        counts = counted.filter(F.col(column).isNotNull()).groupBy("customer_id", column).agg(F.count(F.lit(1)).alias("n"))
        best = counts.groupBy("customer_id").agg(F.min(F.struct((-F.col("n")).alias("less"), column)).alias("best"))
        return best.select("customer_id", F.col(f"best.{column}").alias(name), (-F.col("best.less")).alias(number))

    found = active.join(most("merchant", "favourite_merchant", "merchant_orders"), "customer_id", "left").join(
        most("hour", "peak_hour", "peak_orders"), "customer_id", "left")
    return found.fillna(0, ["merchant_orders", "peak_orders"])
