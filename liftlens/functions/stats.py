"""Statistical column expressions: rounding and the pooled two-sample Student t-test.

The p-value uses the regularised incomplete beta function of Apache Commons Math, which
ships with Spark, through the SQL ``reflect`` function:

    p = I(dof / (dof + t^2); dof / 2, 1 / 2)

This is the exact two-sided tail of Student's t distribution; no normal approximation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_BETA_CLASS = "org.apache.commons.math3.special.Beta"


def half_up(col: Column, scale: int) -> Column:
    """Round half away from zero to ``scale`` decimals."""
    return F.round(col, scale)


def student_t_two_sided_p(t: Column, dof: Column) -> Column:
    """Two-sided p-value of Student's t with ``dof`` degrees of freedom.

    Infinite ``t`` gives 0. NULL in, NULL out (``reflect`` itself raises on NULL, so it is
    only evaluated on rows where both inputs are present and finite).
    """
    d = dof.cast("double")
    t = t.cast("double")
    x = d / (d + t * t)
    beta = F.call_function(
        "reflect",
        F.lit(_BETA_CLASS),
        F.lit("regularizedBeta"),
        x,
        d / F.lit(2.0),
        F.lit(0.5),
    ).cast("double")
    finite = t.isNotNull() & d.isNotNull() & (d >= 1) & ~F.isnan(t)
    p = F.when(finite & (F.abs(t) == F.lit(float("inf"))), F.lit(0.0)).when(finite, beta)
    return F.when(p.isNotNull(), F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0)))


def normal_two_sided_p(z: Column) -> Column:
    """Two-sided p-value of a standard normal ``z``; NULL in, NULL out."""
    tail = F.call_function("reflect", F.lit("org.apache.commons.math3.special.Erf"), F.lit("erfc"), F.abs(z) / F.sqrt(F.lit(2.0)))
    return F.when(z.isNotNull(), tail.cast("double"))


def kolmogorov_p(reach: Column) -> Column:
    """The chance that Kolmogorov's limit distribution exceeds ``reach``: the alternating sum of
    2 exp(-2 j^2 reach^2). Below 1, where that converges slowly, an equal sum is used that
    converges fast. 1 at 0; NULL in, NULL out."""
    large, small = F.lit(0.0), F.lit(0.0)
    for j in range(1, 9):
        large += 2 * (-1) ** (j - 1) * F.exp(-2 * j * j * reach * reach)
        small += F.exp(-((2 * j - 1) ** 2) * math.pi ** 2 / (8 * reach * reach))
    p = F.when(reach <= 0, 1.0).when(reach < 1, 1 - math.sqrt(2 * math.pi) / reach * small).otherwise(large)
    return F.when(reach.isNotNull(), F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0)))


def student_t_critical(tails: Column, dof: Column) -> Column:
    """The value c for which Student's t lies outside -c to c with probability ``tails``, by
    halving the interval that holds it; NULL below one degree of freedom."""
    def halve(at: Column, _: Column) -> Column:
        middle = (at["low"] + at["high"]) / 2
        above = student_t_two_sided_p(middle, dof) < tails
        return F.struct(F.when(above, at["low"]).otherwise(middle).alias("low"), F.when(above, middle).otherwise(at["high"]).alias("high"))

    # With one degree of freedom, where the tails are heaviest, c is below 1 / tails.
    start = F.struct(F.lit(0.0).alias("low"), (1 / tails).alias("high"))
    found = F.aggregate(F.sequence(F.lit(1), F.lit(90)), start, halve, lambda at: (at["low"] + at["high"]) / 2)
    return F.when(dof >= 1, found)


def student_t_quantile(share: float, dof: Column) -> Column:
    """The value below which ``share`` (above 0.5) of Student's t distribution lies; NULL below
    one degree of freedom."""
    return student_t_critical(F.lit(2 * (1 - share)), dof)


def pooled_t_columns(
    n1: Column,
    n0: Column,
    mean1: Column,
    mean0: Column,
    ss: Column,
    min1: Column,
    max1: Column,
    min0: Column,
    max0: Column,
) -> dict[str, Column]:
    """Pooled-variance Student t statistic, degrees of freedom and p-value.

    ``ss`` is the sum over both arms of squared deviations from each arm's own mean.
    Constant arms are detected exactly from their minima and maxima, because the mean of
    a constant sample can drift in floating point while the spread is exactly zero.
    """
    both = (n1 > 0) & (n0 > 0)
    dof = F.when(both, n1 + n0 - F.lit(2)).cast("bigint")
    constant = (min1 == max1) & (min0 == max0)
    ss = F.when(constant, F.lit(0.0)).otherwise(ss)
    s2 = ss / dof.cast("double")
    defined = dof.isNotNull() & (dof >= 1)
    se = F.sqrt(s2 * (F.lit(1.0) / n1.cast("double") + F.lit(1.0) / n0.cast("double")))
    t = (
        F.when(~defined, F.lit(None).cast("double"))
        .when(constant & (min1 == min0), F.lit(None).cast("double"))
        .when(constant & (min1 > min0), F.lit(float("inf")))
        .when(constant, F.lit(float("-inf")))
        .otherwise((mean1 - mean0) / se)
    )
    return {"t_statistic": t, "dof": dof, "p_value": student_t_two_sided_p(t, dof)}
