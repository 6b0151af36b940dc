"""Kernel density curves against a brute-force evaluation."""

import math

import numpy as np
import pytest

from liftlens.operators.density import approx_kernel_density, kernel_density


def _brute(values, points=200, cut=3.0):
    v = np.asarray(values, dtype=float)
    n = len(v)
    h = v.std(ddof=1) * n ** (-0.2)
    x = v.min() - cut * h + np.arange(points) * (v.max() - v.min() + 2 * cut * h) / (points - 1)
    dens = np.exp(-0.5 * ((x[:, None] - v[None, :]) / h) ** 2).sum(axis=1) / (n * h * math.sqrt(2 * math.pi))
    return h, x, dens


def test_three_point_sample(spark):
    df = spark.createDataFrame([("g", 1.0), ("g", 2.0), ("g", 4.0)], "g string, v double")
    rows = sorted(kernel_density(df, ["g"], "v").collect(), key=lambda r: r["point"])
    assert len(rows) == 200
    assert rows[0]["x"] == pytest.approx(-2.6786239703, abs=1e-9)
    assert rows[-1]["x"] == pytest.approx(7.6786239703, abs=1e-9)
    h, x, dens = _brute([1.0, 2.0, 4.0])
    assert h == pytest.approx(1.2262079901, abs=1e-9)
    assert [r["density"] for r in rows] == pytest.approx(list(dens), rel=1e-9)


def test_groups_are_normalised_alone_and_small_groups_get_no_curve(spark):
    rnd = np.random.default_rng(3)
    a = list(rnd.normal(50, 10, 300))
    b = list(rnd.exponential(20, 120)) + [5.0] * 30
    rows = [("a", float(v)) for v in a] + [("b", float(v)) for v in b] + [("one", 1.0), ("flat", 2.0), ("flat", 2.0), ("nul", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    curves = kernel_density(df, ["g"], "v").collect()
    assert {r["g"] for r in curves} == {"a", "b"}
    for g, values in (("a", a), ("b", b)):
        got = sorted((r for r in curves if r["g"] == g), key=lambda r: r["point"])
        _, x, dens = _brute(values)
        assert [r["density"] for r in got] == pytest.approx(list(dens), rel=1e-9, abs=1e-15)
        area = np.trapezoid([r["density"] for r in got], [r["x"] for r in got])
        assert area == pytest.approx(1.0, abs=0.01)


def test_approximate_curves_stay_within_tolerance(spark):
    rnd = np.random.default_rng(5)
    values = list(rnd.lognormal(3, 1, 2000)) + [10000.0]
    df = spark.createDataFrame([("g", float(v)) for v in values], "g string, v double")
    exact = {r["point"]: r["density"] for r in kernel_density(df, ["g"], "v").collect()}
    approx = {r["point"]: r["density"] for r in approx_kernel_density(df, ["g"], "v").collect()}
    top = max(exact.values())
    for p, d in exact.items():
        assert abs(approx[p] - d) <= max(0.01 * d, 1e-4 * top)
