"""Tests that compare whole distributions of the arms instead of their means.

Both need every value's place among all others. Equal values are counted first, so a metric
with few distinct values is small however many customers there are, and the sorted counts are
added up over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftlens.functions.stats import kolmogorov_p, normal_two_sided_p
from liftlens.operators.running import with_totals_below
from liftlens.operators.ttest import CONTROL, TARGET

SEGMENT = "customer_categorization"


def _samples(long: DataFrame) -> DataFrame:
    """Arm sizes for every segment and metric of long-form metrics, null segment included."""
    value = F.nanvl("value", F.lit(None).cast("double"))
    return long.groupBy(SEGMENT, "metric").agg(*[
        F.count(F.when(F.col("is_target") == arm, value)).alias(f"n_{arm}") for arm in (TARGET, CONTROL)])


def _compared(long: DataFrame, written: Callable[[DataFrame, str], DataFrame], *statistics: Column) -> DataFrame:
    """``_samples`` with ``statistics`` over each sample's distinct values. A value has its
    occurrences in each arm (``target``, ``control``) and those of lower values
    (``target_below``, ``control_below``)."""
    name = F.concat_ws(":", "metric", SEGMENT, F.isnull(SEGMENT).cast("string")).alias("_sample")
    sizes = written(_samples(long).select("*", name), "sizes")
    valued = long.filter(F.col("is_target").isin(TARGET, CONTROL) & F.col("value").isNotNull() & ~F.isnan("value"))
    counted = valued.groupBy(name, "value").agg(*[F.count(F.when(F.col("is_target") == arm, 1)).alias(arm) for arm in (TARGET, CONTROL)])
    placed = with_totals_below(written(counted, "values"), "_sample", "value", [TARGET, CONTROL], written)
    sized = placed.join(F.broadcast(sizes.select("_sample", "n_target", "n_control")), "_sample")
    return sizes.join(sized.groupBy("_sample").agg(*statistics), "_sample", "left").drop("_sample")


def rank_sum_test(long: DataFrame, written: Callable[[DataFrame, str], DataFrame], alpha: float = 0.05) -> DataFrame:
    """Mann-Whitney's test of every segment and metric: how often a target value is larger than
    a control value, and whether that is more than chance.

    Equal values count half and lower the variance. ``win_share`` is null if an arm is empty,
    and the test also if all values are equal. ``written`` writes a table and reads it back.
    """
    wins = F.sum(F.col("target").cast("decimal(18,0)") * (2 * F.col("control_below") + F.col("control")).cast("decimal(19,0)"))
    same = (F.col("target") + F.col("control")).cast("double")
    rows = _compared(long, written, wins.cast("double").alias("_wins"), F.sum(same * same * same - same).alias("_ties"), F.count(F.lit(1)).alias("_distinct"))
    n1, n0 = F.col("n_target").cast("double"), F.col("n_control").cast("double")
    n = n1 + n0
    share = F.when((n1 > 0) & (n0 > 0), F.col("_wins") / (2 * n1 * n0))
    spread = F.sqrt((n + 1 - F.col("_ties") / (n * (n - 1))) / (12 * n1 * n0))
    rows = rows.withColumn("win_share", share).withColumn("z_statistic", F.when(share.isNotNull() & (F.col("_distinct") > 1), (share - 0.5) / spread))
    rows = rows.withColumn("p_value", normal_two_sided_p(F.col("z_statistic")))
    lift = F.coalesce((F.col("p_value") <= alpha) & (F.col("z_statistic") > 0), F.lit(False))
    return rows.select(SEGMENT, "metric", "n_target", "n_control", "win_share", "z_statistic", "p_value", lift.alias("is_lift"))


def distribution_gap_test(long: DataFrame, written: Callable[[DataFrame, str], DataFrame], alpha: float = 0.05) -> DataFrame:
    """Kolmogorov and Smirnov's test of every segment and metric: the largest difference between
    the shares of both arms that lie at or below a value, and a value at which it is reached.

    All three statistics are null if an arm is empty. ``written`` writes a table and reads it
    back.
    """
    def share(arm: str) -> Column:
        return F.try_divide(F.col(f"{arm}_below") + F.col(arm), F.col(f"n_{arm}"))

    gap = F.abs(share(TARGET) - share(CONTROL))
    rows = _compared(long, written, F.max(gap).alias("gap"), F.max_by("value", gap).alias("gap_at"))
    reach = F.col("gap") * F.sqrt(F.try_divide(F.col("n_target").cast("double") * F.col("n_control"), F.col("n_target") + F.col("n_control")))
    rows = rows.withColumn("p_value", kolmogorov_p(reach))
    return rows.select(SEGMENT, "metric", "n_target", "n_control", "gap", "gap_at", "p_value",
                       F.coalesce(F.col("p_value") <= alpha, F.lit(False)).alias("is_different"))
