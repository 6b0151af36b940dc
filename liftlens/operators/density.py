"""Gaussian kernel density curves per group, computed on the cluster.

For a group with n values, sample standard deviation s, minimum lo and maximum hi:

    h = s * n^(-1/5)                       (Scott's rule)
    x_i = lo - cut h + i (hi - lo + 2 cut h) / (points - 1),   i = 0 .. points - 1
    f(x) = sum_v exp(-((x - v) / h)^2 / 2) / (n h sqrt(2 pi))

Each group is normalised on its own. Groups with fewer than 2 values or no spread get
no curve.

Exact curves group equal values first (weight = multiplicity), then expand each
distinct value against the grid with a generator and sum per grid point; partial
aggregation keeps the shuffle at one row per group, point and task. The per-group
moments (one row per group) are broadcast to the values, so a group holding most of the
values is never gathered into one task; callers whose number of groups grows with the
data pass ``few_groups=False`` and leave the join to Spark's planner. The approximate
variant bins values linearly onto a grid of spacing h / 16 before the kernel sum, so its
cost is bounded by the number of non-empty bins rather than by n.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlens.operators.joins import join_null_safe

SQRT_2PI = math.sqrt(2.0 * math.pi)


def group_moments(samples: DataFrame, groups: list[str], value: str) -> DataFrame:
    """n, s, lo, hi and bandwidth h per group, for groups that get a curve."""
    v = F.col(value)
    stats = samples.filter(v.isNotNull() & ~F.isnan(v)).groupBy(*groups).agg(
        F.count(v).alias("_n"),
        F.stddev_samp(v).alias("_s"),
        F.min(v).alias("_lo"),
        F.max(v).alias("_hi"),
    )
    return stats.filter((F.col("_n") >= 2) & (F.col("_hi") > F.col("_lo")) & (F.col("_s") > 0)).withColumn(
        "_h", F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2))
    )


def _curve(weighted: DataFrame, stats: DataFrame, groups: list[str], points: int, cut: float,
           few_groups: bool) -> DataFrame:
    """Kernel sums of weighted support points (``_v``, ``_w``) on each group's grid."""
    joined = join_null_safe(weighted, stats, groups, broadcast_right=few_groups)
    span = F.col("_hi") - F.col("_lo") + F.lit(2.0 * cut) * F.col("_h")
    x = F.col("_lo") - F.lit(cut) * F.col("_h") + F.col("point").cast("double") * span / F.lit(float(points - 1))
    expanded = joined.withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1)))).withColumn("x", x)
    z = (F.col("x") - F.col("_v")) / F.col("_h")
    kernel = F.col("_w") * F.exp(F.lit(-0.5) * z * z)
    summed = expanded.groupBy(*groups, "point").agg(
        F.first("x").alias("x"), F.sum(kernel).alias("_k"), F.first("_n").alias("_n"), F.first("_h").alias("_h")
    )
    density = F.col("_k") / (F.col("_n").cast("double") * F.col("_h") * F.lit(SQRT_2PI))
    return summed.select(*groups, F.col("point").cast("int").alias("point"), "x", density.alias("density"))


def kernel_density(samples: DataFrame, groups: list[str], value: str,
                   points: int = 200, cut: float = 3.0, few_groups: bool = True) -> DataFrame:
    """Exact Gaussian KDE curve (``points`` grid points) of ``value`` for each group."""
    stats = group_moments(samples, groups, value)
    v = F.col(value)
    weighted = (
        samples.filter(v.isNotNull() & ~F.isnan(v))
        .groupBy(*groups, value)
        .agg(F.count(F.lit(1)).cast("double").alias("_w"))
        .withColumnRenamed(value, "_v")
    )
    return _curve(weighted, stats, groups, points, cut, few_groups)


def approx_kernel_density(samples: DataFrame, groups: list[str], value: str,
                          points: int = 200, cut: float = 3.0, bins_per_bandwidth: int = 16,
                          few_groups: bool = True) -> DataFrame:
    """Gaussian KDE from linearly binned values (bin width h / ``bins_per_bandwidth``).

    Same groups, grid and bandwidth as :func:`kernel_density`. Linear binning moves each
    value's weight to the two nearest bin centres; with 16 bins per bandwidth the relative
    error of the Gaussian kernel sum is far below 1%.
    """
    stats = group_moments(samples, groups, value)
    v = F.col(value)
    vals = join_null_safe(samples.filter(v.isNotNull() & ~F.isnan(v)).select(*groups, value),
                          stats.select(*groups, "_lo", "_h"), groups, broadcast_right=few_groups)
    delta = F.col("_h") / F.lit(float(bins_per_bandwidth))
    pos = (F.col(value) - F.col("_lo")) / delta
    j = F.floor(pos).cast("bigint")
    frac = pos - j.cast("double")
    pieces = F.array(
        F.struct(j.alias("bin"), (F.lit(1.0) - frac).alias("wt")),
        F.struct((j + F.lit(1)).alias("bin"), frac.alias("wt")),
    )
    binned = (
        vals.select(*groups, "_lo", "_h", F.explode(pieces).alias("_p"))
        .groupBy(*groups, F.col("_p.bin").alias("bin"))
        .agg(F.sum("_p.wt").alias("_w"), F.first("_lo").alias("_lo0"), F.first("_h").alias("_h0"))
        .filter(F.col("_w") > 0)
    )
    weighted = binned.select(
        *groups, "_w",
        (F.col("_lo0") + F.col("bin").cast("double") * F.col("_h0") / F.lit(float(bins_per_bandwidth))).alias("_v"),
    )
    return _curve(weighted, stats, groups, points, cut, few_groups)
