"""What the readout's t-tests leave open: unequal variances, many tests at once, the size of
a lift, and the smallest lift an experiment could have seen.

All take long-form metrics or a finished readout and return one row per segment and metric.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftlens.functions.stats import student_t_critical, student_t_quantile, student_t_two_sided_p
from liftlens.operators.ttest import arm_moments, flag_lift, t_test, t_test_of_moments

SEGMENT = ["customer_categorization"]


def _arm(suffix: str, low: str, high: str, spread: str) -> tuple[Column, Column, Column]:
    """Count, mean and sum of squared deviations of an arm; exact if all its values are equal."""
    n, same = F.col(f"n_{suffix}").cast("double"), F.col(low) == F.col(high)
    return n, F.when(same, F.col(low)).otherwise(F.col(f"mean_{suffix}")), F.when(same, 0.0).otherwise(n * F.col(spread))


def _arms() -> tuple[tuple[Column, Column, Column], tuple[Column, Column, Column]]:
    return _arm("target", "_min_t", "_max_t", "_vp_t"), _arm("control", "_min_c", "_max_c", "_vp_c")


def welch_t_test(long: DataFrame, alpha: float = 0.05) -> DataFrame:
    """The flagged pooled test beside the unequal-variance test of the same samples."""
    (n1, m1, ss1), (n0, m0, ss0) = _arms()
    moments = arm_moments(long, SEGMENT)
    a, b = F.try_divide(ss1, n1 * (n1 - 1)), F.try_divide(ss0, n0 * (n0 - 1))
    parts = moments.filter((n1 >= 2) & (n0 >= 2)).select(
        *SEGMENT, "metric", (m1 - m0).alias("_d"), a.alias("_a"), b.alias("_b"), n1.alias("_n1"), n0.alias("_n0"))
    same = F.col("_a") + F.col("_b") == 0
    sign = F.when(F.col("_d") > 0, float("inf")).when(F.col("_d") < 0, float("-inf"))
    t = F.when(same, sign).otherwise(F.try_divide(F.col("_d"), F.sqrt(F.col("_a") + F.col("_b"))))
    dof = F.when(~same, F.try_divide((F.col("_a") + F.col("_b")) ** 2, F.col("_a") ** 2 / (F.col("_n1") - 1) + F.col("_b") ** 2 / (F.col("_n0") - 1)))
    tested = parts.select(*SEGMENT, "metric", t.alias("welch_t"), dof.alias("welch_dof"))
    p = F.when(F.abs("welch_t") == float("inf"), 0.0).otherwise(student_t_two_sided_p(F.col("welch_t"), F.col("welch_dof")))
    tested = tested.withColumn("welch_p_value", p)
    lift = F.coalesce((F.col("welch_p_value") <= alpha) & (F.col("welch_t") > 0), F.lit(False))
    keyed = tested.withColumnRenamed(SEGMENT[0], "_segment").withColumnRenamed("metric", "_metric")
    pooled = flag_lift(t_test(long), alpha)
    on = pooled[SEGMENT[0]].eqNullSafe(keyed["_segment"]) & (pooled["metric"] == keyed["_metric"])
    return pooled.join(keyed, on, "left").drop("_segment", "_metric").withColumn("welch_is_lift", lift)


def adjust_p_values(readout: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Benjamini-Hochberg: add ``p_adjusted`` over all tests together and ``is_lift_adjusted``.

    The readout has one row per segment and metric, so its windows span a few dozen rows.
    """
    tests = Window.partitionBy(F.col("p_value").isNull())
    # Equal p-values share the largest of their ranks: the smallest product among them.
    rank = F.count(F.lit(1)).over(tests.orderBy("p_value").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    scaled = readout.withColumn("_scaled", F.when(F.col("p_value").isNotNull(), F.col("p_value") * F.count(F.lit(1)).over(tests) / rank))
    later = tests.orderBy("p_value").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    least = F.greatest(F.least(F.min("_scaled").over(later), F.lit(1.0)), "p_value")
    adjusted = scaled.withColumn("p_adjusted", F.when(F.col("p_value").isNotNull(), least)).drop("_scaled")
    return adjusted.withColumn("is_lift_adjusted", F.coalesce((F.col("p_adjusted") <= alpha) & (F.col("t_statistic") > 0), F.lit(False)))


def _pooled(long: DataFrame, by: list[str] = SEGMENT) -> DataFrame:
    """Arm moments with ``dof`` and the pooled variance ``s2``, null below one degree."""
    (n1, _, ss1), (n0, _, ss0) = _arms()
    dof = F.when((n1 > 0) & (n0 > 0), F.col("n_target") + F.col("n_control") - 2)
    return arm_moments(long, by).withColumn("dof", dof.cast("bigint")).withColumn(
        "s2", F.when(F.col("dof") >= 1, (ss1 + ss0) / F.col("dof")))


def lift_confidence_intervals(long: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Relative lift of target over control and every lift the pooled test would not reject
    (Fieller's interval)."""
    (n1, m1, _), (n0, m0, _) = _arms()
    rows = _pooled(long).withColumn("_c", student_t_quantile(1 - alpha / 2, F.col("dof")))
    g, h = F.col("_c") ** 2 * F.col("s2") / n0, F.col("_c") ** 2 * F.col("s2") / n1
    lift = F.when(m0 > 0, m1 / m0 - 1)
    root = F.sqrt(F.greatest(m0 ** 2 * h + g * m1 ** 2 - g * h, F.lit(0.0)))
    finite = lift.isNotNull() & (m0 ** 2 > g)

    def end(sign: int) -> Column:
        return F.when(lift.isNotNull() & (F.col("s2") == 0), lift).when(finite, (m1 * m0 + sign * root) / (m0 ** 2 - g) - 1)

    return rows.select(*SEGMENT, "metric", "n_target", "n_control", "mean_target", "mean_control",
                       lift.alias("relative_lift"), end(-1).alias("lift_lower"), end(1).alias("lift_upper"))


def minimum_detectable_effect(long: DataFrame, alpha: float = 0.05, power: float = 0.8) -> DataFrame:
    """The smallest difference of the means that the pooled test detects with ``power``."""
    (n1, _, _), (n0, m0, _) = _arms()
    quantiles = student_t_quantile(1 - alpha / 2, F.col("dof")) + student_t_quantile(power, F.col("dof"))
    rows = _pooled(long).withColumn("pooled_sd", F.sqrt("s2"))
    rows = rows.withColumn("mde", F.when(F.col("s2").isNotNull(), quantiles * F.col("pooled_sd") * F.sqrt(1 / n1 + 1 / n0)))
    return rows.select(*SEGMENT, "metric", "n_target", "n_control", "mean_control", "dof", "pooled_sd", "mde",
                       F.when(m0 > 0, F.col("mde") / m0).alias("mde_relative"))


def sequential_readout(long: DataFrame, alpha: float = 0.05, least: int = 30) -> DataFrame:
    """The t-test as of each week, with bounds for the difference that hold at every look.

    ``long`` holds cumulative metrics with ``as_of_week``. A look is a week with at least
    ``least`` values in each arm. Look k may err with probability alpha / (k (k + 1)); these add
    up to alpha over all looks there can ever be, so the test can be stopped at any of them.
    ``first_lift_week`` is the first week whose lower bound was above 0.
    """
    by = ["as_of_week", *SEGMENT]
    moments = _pooled(long, by)
    tested = t_test_of_moments(moments.select(*[c for c in moments.columns if c not in ("dof", "s2")], "s2"), by)
    test = Window.partitionBy(*SEGMENT, "metric")
    so_far = test.orderBy("as_of_week").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = (F.col("n_target") >= least) & (F.col("n_control") >= least)
    looked = tested.withColumn("look", F.when(counts, F.count(F.when(counts, 1)).over(so_far)).cast("int"))
    reach = student_t_critical(alpha / (F.col("look") * (F.col("look") + 1)), F.col("dof")) * F.sqrt(F.col("s2") * (1 / F.col("n_target") + 1 / F.col("n_control")))
    difference = F.col("mean_target") - F.col("mean_control")
    bounded = looked.withColumn("_reach", F.when(counts, reach)).withColumn("lower", difference - F.col("_reach")).withColumn("upper", difference + F.col("_reach"))
    first = F.min(F.when(F.col("lower") > 0, F.col("as_of_week"))).over(so_far)
    return bounded.withColumn("first_lift_week", first).drop("s2", "_reach")
