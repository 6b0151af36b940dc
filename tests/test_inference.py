"""Follow-up statistics against the plain formulas on small samples."""

from __future__ import annotations

import math
from statistics import mean, variance

import pytest

from liftlens.functions.stats import student_t_quantile, student_t_two_sided_p
from liftlens.operators import inference

SAMPLES = {
    "plain": ([5.0, 7.5, 9.0, 4.0, 8.0, 7.0], [3.0, 4.0, 6.5, 2.0]),
    "constant": ([2.0, 2.0, 2.0], [1.0, 1.0]),
    "same": ([2.0, 2.0], [2.0, 2.0]),
    "one": ([4.0], [1.0, 3.0, 2.0]),
    "half": ([3.0, 3.0, 3.0], [1.0, 2.0, 2.5]),
    "alone": ([1.0, 2.0], []),
    "zero": ([1.0, 2.0], [0.0, 0.0, 0.0]),
}


@pytest.fixture(scope="module")
def long(spark):
    rows = [(name, "m", arm, float(v)) for name, arms in SAMPLES.items() for arm, values in zip(("target", "control"), arms, strict=True) for v in values]
    return spark.createDataFrame(rows, "customer_categorization string, metric string, is_target string, value double").cache()


def by_name(df):
    return {r.customer_categorization: r for r in df.collect()}


def p_of(spark, t, dof):
    from pyspark.sql import functions as F

    return spark.range(1).select(student_t_two_sided_p(F.lit(float(t)), F.lit(float(dof)))).first()[0]


def test_quantiles(spark):
    from pyspark.sql import functions as F

    # Published table values of Student's t.
    for share, dof, value in [(0.975, 1, 12.7062), (0.975, 10, 2.22814), (0.8, 5, 0.919544), (0.975, 10 ** 6, 1.95997)]:
        assert spark.range(1).select(student_t_quantile(share, F.lit(dof))).first()[0] == pytest.approx(value, rel=1e-5)
    assert spark.range(1).select(student_t_quantile(0.975, F.lit(0))).first()[0] is None


def test_welch(spark, long):
    rows = by_name(inference.welch_t_test(long))
    for name in ("plain", "half"):
        x, y = SAMPLES[name]
        a, b = variance(x) / len(x), variance(y) / len(y)
        t = (mean(x) - mean(y)) / math.sqrt(a + b)
        dof = (a + b) ** 2 / (a ** 2 / (len(x) - 1) + b ** 2 / (len(y) - 1))
        r = rows[name]
        assert (r.welch_t, r.welch_dof, r.welch_p_value) == pytest.approx((t, dof, p_of(spark, t, dof)))
        assert r.welch_is_lift == (r.welch_p_value <= 0.05 and t > 0)
    assert rows["constant"][-4:] == (math.inf, None, 0.0, True)
    for name in ("same", "one", "alone"):
        assert rows[name][-4:] == (None, None, None, False)


def test_adjusted_p_values(spark):
    p = [0.01, 0.04, 0.03, 0.04, None, 0.9, 0.0005]
    readout = spark.createDataFrame([(str(i), x, 1.0) for i, x in enumerate(p)], "k string, p_value double, t_statistic double")
    known = [x for x in p if x is not None]
    got = {r.k: r for r in inference.adjust_p_values(readout).collect()}
    for i, x in enumerate(p):
        want = None if x is None else min(1.0, *[len(known) * y / sum(z <= y for z in known) for y in known if y >= x])
        assert got[str(i)].p_adjusted == (None if want is None else pytest.approx(want))
        assert got[str(i)].is_lift_adjusted == (want is not None and want <= 0.05)


def test_interval_ends_are_where_the_test_turns(spark, long):
    rows = by_name(inference.lift_confidence_intervals(long))
    x, y = SAMPLES["plain"]
    r, dof = rows["plain"], len(x) + len(y) - 2
    s2 = (variance(x) * (len(x) - 1) + variance(y) * (len(y) - 1)) / dof
    assert r.relative_lift == pytest.approx(mean(x) / mean(y) - 1)
    assert r.lift_lower < r.relative_lift < r.lift_upper
    for end in (r.lift_lower, r.lift_upper):
        t = (mean(x) - (1 + end) * mean(y)) / math.sqrt(s2 * (1 / len(x) + (1 + end) ** 2 / len(y)))
        assert p_of(spark, t, dof) == pytest.approx(0.05)
    assert rows["constant"][-3:] == (1.0, 1.0, 1.0)
    assert rows["alone"][-3:] == rows["zero"][-3:] == (None, None, None)


def test_minimum_detectable_effect(long):
    rows = by_name(inference.minimum_detectable_effect(long))
    x, y = SAMPLES["plain"]
    sd = math.sqrt((variance(x) * 5 + variance(y) * 3) / 8)
    assert rows["plain"].pooled_sd == pytest.approx(sd)
    assert rows["plain"].mde == pytest.approx((2.306004 + 0.888890) * sd * math.sqrt(1 / 6 + 1 / 4), rel=1e-5)
    assert rows["constant"].mde == 0 and rows["alone"].mde is None and rows["zero"].mde_relative is None
