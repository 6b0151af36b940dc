"""Segmented two-sample tests of target against control.

Every (segment, metric) pair is one group of a single aggregation over the long-form
metrics: conditional counts, means, population variances and extrema per arm. The
result has one row per segment and metric however many customers there are, so nothing
customer-level leaves the executors.

The test is the pooled-variance Student t-test (equal variances), not Welch's:

    dof = n1 + n0 - 2,  s2 = (n1 var1 + n0 var0) / dof,
    t = (mean1 - mean0) / sqrt(s2 (1/n1 + 1/n0)),  p = I(dof / (dof + t^2); dof/2, 1/2)

A flagged lift is a per-segment comparison with no correction for the number of tests,
and segments come from behaviour during the test, so a lift is not by itself a causal
estimate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlens.functions.stats import pooled_t_columns
from liftlens.operators.metrics import METRICS, metrics_long

TARGET = "target"
CONTROL = "control"


def _arm_value(arm_col: str, label: str):
    return F.when(F.col(arm_col) == F.lit(label), F.nanvl(F.col("value"), F.lit(None).cast("double")))


def arm_moments(long: DataFrame, by: list[str], arm_col: str = "is_target",
                target: str = TARGET, control: str = CONTROL) -> DataFrame:
    """Per group and metric: count, mean, population variance, sample sd, min and max per arm."""
    t = _arm_value(arm_col, target)
    c = _arm_value(arm_col, control)
    return long.groupBy(*by, "metric").agg(
        F.count(t).alias("n_target"),
        F.count(c).alias("n_control"),
        F.avg(t).alias("mean_target"),
        F.avg(c).alias("mean_control"),
        F.var_pop(t).alias("_vp_t"),
        F.var_pop(c).alias("_vp_c"),
        F.stddev_samp(t).alias("sd_target"),
        F.stddev_samp(c).alias("sd_control"),
        F.min(t).alias("_min_t"),
        F.max(t).alias("_max_t"),
        F.min(c).alias("_min_c"),
        F.max(c).alias("_max_c"),
    )


def arm_summary(long: DataFrame, by: list[str] | None = None, arm_col: str = "is_target") -> DataFrame:
    """Sample size, mean and sample standard deviation of each metric per arm."""
    by = ["customer_categorization"] if by is None else list(by)
    m = arm_moments(long, by, arm_col)
    return m.select(
        *by, "metric",
        F.col("n_target").cast("bigint"), F.col("n_control").cast("bigint"),
        "mean_target", "mean_control",
        F.when(F.col("n_target") >= 2, F.col("sd_target")).alias("sd_target"),
        F.when(F.col("n_control") >= 2, F.col("sd_control")).alias("sd_control"),
    )


def t_test(long: DataFrame, by: list[str] | None = None, arm_col: str = "is_target",
           target: str = TARGET, control: str = CONTROL) -> DataFrame:
    """Pooled two-sample t-test per group and metric of long-form metrics."""
    by = ["customer_categorization"] if by is None else list(by)
    return t_test_of_moments(arm_moments(long, by, arm_col, target, control), by)


def t_test_of_moments(m: DataFrame, by: list[str]) -> DataFrame:
    """The pooled t-test from :func:`arm_moments`; other columns of ``m`` are kept at the end."""
    others = m.columns[m.columns.index("_max_c") + 1:]
    n1 = F.col("n_target")
    n0 = F.col("n_control")
    ss = n1.cast("double") * F.col("_vp_t") + n0.cast("double") * F.col("_vp_c")
    stats = pooled_t_columns(
        n1, n0, F.col("mean_target"), F.col("mean_control"), ss,
        F.col("_min_t"), F.col("_max_t"), F.col("_min_c"), F.col("_max_c"),
    )
    return m.select(
        *by, "metric",
        n1.cast("bigint").alias("n_target"), n0.cast("bigint").alias("n_control"),
        "mean_target", "mean_control",
        stats["t_statistic"].alias("t_statistic"),
        stats["dof"].alias("dof"),
        stats["p_value"].alias("p_value"),
        *others,
    )


def flag_lift(results: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Add is_significant (p <= alpha), is_positive (t > 0) and is_lift (both); never NULL."""
    sig = F.coalesce(F.col("p_value") <= F.lit(alpha), F.lit(False))
    pos = F.coalesce(F.col("t_statistic") > F.lit(0.0), F.lit(False))
    return results.withColumns({"is_significant": sig, "is_positive": pos, "is_lift": sig & pos})


def segmented_t_test(metrics: DataFrame, by: list[str] | None = None, arm_col: str = "is_target",
                     metric_names: list[str] = METRICS) -> DataFrame:
    """t-test of every metric within each segment, straight from wide customer metrics."""
    by = ["customer_categorization"] if by is None else list(by)
    return t_test(metrics_long(metrics, by, arm_col, metric_names), by, arm_col)


def lookup_results(results: DataFrame, pairs: list[tuple[str, str]],
                   segment_col: str = "customer_categorization") -> DataFrame:
    """Rows of a readout for the given (segment, metric) pairs; absent pairs give no row."""
    cond = None
    for seg, metric in pairs:
        c = (F.col(segment_col) == F.lit(seg)) & (F.col("metric") == F.lit(metric))
        cond = c if cond is None else cond | c
    return results.filter(cond)
