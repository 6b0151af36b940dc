"""Pooled two-sample t-test against known values and an independent p-value series."""

import math

import pytest

from liftlens.operators.ttest import flag_lift, t_test


def _series_p(t: float, dof: int) -> float:
    """Two-sided Student t tail for integer dof (Abramowitz and Stegun 26.7.3-4)."""
    a = math.atan(abs(t) / math.sqrt(dof))
    c = math.cos(a)
    if dof % 2 == 0:
        s = sum(math.exp(math.lgamma(k + 0.5) - math.lgamma(k + 1) - math.lgamma(0.5)) * c ** (2 * k)
                for k in range(dof // 2))
        p = 1 - math.sin(a) * s
    else:
        s = sum(math.exp(math.lgamma(k + 1) + math.lgamma(1.5) - math.lgamma(k + 1.5)) * c ** (2 * k + 1)
                for k in range((dof - 1) // 2))
        p = 1 - (2 / math.pi) * (a + math.sin(a) * s)
    return max(p, 0.0)


CASES = [
    ("a", [10, 12, 14, 16], [7, 8, 9], 5, 3.1209389197, 0.0262243938, True),
    ("b", [7, 8, 9], [10, 12, 14, 16], 5, -3.1209389197, 0.0262243938, False),
    ("c", [1, 2, 3, 4, 5], [2, 4, 6, 8, 10], 8, -1.8973665961, 0.0943497728, False),
    ("d", [5], [1, 2, 3], 2, 2.5980762114, 0.1216899343, False),
    ("e", [1, 2, 3, None, float("nan")], [1, 2, 3], 4, 0.0, 1.0, False),
    ("f", [2, 2], [1, 1], 2, float("inf"), 0.0, True),
    ("g", [1, 1], [1, 1], 2, None, None, False),
    ("h", [], [1, 2, 3], None, None, None, False),
]


@pytest.fixture(scope="module")
def results(spark):
    rows = []
    for seg, target, control, *_ in CASES:
        rows += [(seg, "target", float(v) if v is not None else None) for v in target]
        rows += [(seg, "control", float(v)) for v in control]
        rows += [(seg, "Target", 99.0), (seg, None, 98.0)]
    long = spark.createDataFrame(rows, "seg string, is_target string, value double").selectExpr(
        "seg", "is_target", "'m' AS metric", "value")
    return {r["seg"]: r for r in flag_lift(t_test(long, by=["seg"])).collect()}


@pytest.mark.parametrize("case", CASES, ids=[c[0] for c in CASES])
def test_known_values(results, case):
    seg, target, control, dof, t, p, lift = case
    r = results[seg]
    assert r["dof"] == dof
    assert r["n_target"] == sum(1 for v in target if v is not None and v == v)
    if t is None:
        assert r["t_statistic"] is None and r["p_value"] is None
    else:
        assert r["t_statistic"] == pytest.approx(t, abs=1e-9)
        assert r["p_value"] == pytest.approx(p, abs=1e-9)
    assert r["is_lift"] is lift
    assert r["is_significant"] in (True, False) and r["is_positive"] in (True, False)


@pytest.mark.parametrize("t,dof", [(0.5, 1), (2.0, 3), (1.3, 10), (3.7, 25), (0.01, 100), (2.2, 1499)])
def test_p_value_matches_the_series(spark, t, dof):
    from pyspark.sql import functions as F

    from liftlens.functions.stats import student_t_two_sided_p

    p = spark.range(1).select(student_t_two_sided_p(F.lit(t), F.lit(dof)).alias("p")).first()["p"]
    assert p == pytest.approx(_series_p(t, dof), abs=1e-10)


def test_swapping_arms_negates_t_and_keeps_p(spark):
    import random

    rnd = random.Random(7)
    rows = [("s", "target" if i % 3 else "control", rnd.gauss(10, 3)) for i in range(200)]
    swapped = [(s, "control" if a == "target" else "target", v) for s, a, v in rows]
    schema = "seg string, is_target string, value double"
    a = t_test(spark.createDataFrame(rows, schema).selectExpr("seg", "is_target", "'m' metric", "value"), by=["seg"]).first()
    b = t_test(spark.createDataFrame(swapped, schema).selectExpr("seg", "is_target", "'m' metric", "value"), by=["seg"]).first()
    assert a["t_statistic"] == pytest.approx(-b["t_statistic"])
    assert a["p_value"] == pytest.approx(b["p_value"])


def _brute_force_readout(metrics):
    """Per segment and metric, the pooled t-test computed row by row in Python."""
    from liftlens.operators.metrics import METRICS

    groups = {}
    for row in metrics:
        for m in METRICS:
            v = row[m]
            if v is None or v != v or row["is_target"] not in ("target", "control"):
                groups.setdefault((row["customer_categorization"], m), {"target": [], "control": []})
                continue
            groups.setdefault((row["customer_categorization"], m), {"target": [], "control": []})[row["is_target"]].append(float(v))
    out = {}
    for key, arms in groups.items():
        x1, x0 = arms["target"], arms["control"]
        n1, n0 = len(x1), len(x0)
        m1 = sum(x1) / n1 if n1 else None
        m0 = sum(x0) / n0 if n0 else None
        t = p = dof = None
        if n1 and n0:
            dof = n1 + n0 - 2
            if dof >= 1:
                s2 = (sum((v - m1) ** 2 for v in x1) + sum((v - m0) ** 2 for v in x0)) / dof
                if s2 > 0:
                    t = (m1 - m0) / math.sqrt(s2 * (1 / n1 + 1 / n0))
                    p = _series_p(t, dof)
        out[key] = (n1, n0, m1, m0, t, dof, p)
    return out


def test_readout_matches_brute_force_on_real_metrics(spark, sf001):
    from liftlens.plans import jobs

    metrics = jobs.customer_metrics_job(spark, sf001).collect()
    want = _brute_force_readout(metrics)
    got = {(r["customer_categorization"], r["metric"]): r for r in jobs.experiment_readout(spark, sf001).collect()}
    assert set(got) == set(want)
    for key, (n1, n0, m1, m0, t, dof, p) in want.items():
        r = got[key]
        assert (r["n_target"], r["n_control"], r["dof"]) == (n1, n0, dof), key
        for name, value in [("mean_target", m1), ("mean_control", m0), ("t_statistic", t)]:
            assert (r[name] is None) == (value is None), (key, name)
            if value is not None:
                assert r[name] == pytest.approx(value, rel=1e-9, abs=1e-9), (key, name)
        if p is not None:
            assert r["p_value"] == pytest.approx(p, abs=1e-9), key
            assert r["is_lift"] is (p <= 0.05 and t > 0), key


def test_arm_summary_matches_brute_force(spark, sf001):
    from statistics import mean, stdev

    from liftlens.plans import jobs

    values = {}
    for r in jobs.customer_metrics_long(spark, sf001).collect():
        own = values.setdefault((r.customer_categorization, r.metric), {"target": [], "control": []})
        if r.value is not None and r.is_target in own:
            own[r.is_target].append(r.value)
    got = {(r.customer_categorization, r.metric): r for r in jobs.arm_summary(spark, sf001).collect()}
    assert set(got) == set(values)
    for key, own in values.items():
        for arm, v in own.items():
            assert got[key][f"n_{arm}"] == len(v)
            assert got[key][f"mean_{arm}"] == (pytest.approx(mean(v), rel=1e-9) if v else None)
            assert got[key][f"sd_{arm}"] == (pytest.approx(stdev(v), rel=1e-9, abs=1e-9) if len(v) > 1 else None)


@pytest.mark.parametrize(("job", "column", "out"), [("t_test_by_platform", "origin_platform", "platform"),
                                                    ("t_test_by_state", "delivery_address_state", "state")])
def test_t_tests_by_order_attribute_match_brute_force(spark, sf001, job, column, out):
    from liftlens.plans import jobs, readout

    tables = [spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("order_log", "assignment_archives", "merchants")]
    groups = {}
    for r in readout.enriched_orders(*tables, extra_columns=(column,)).collect():
        name = r[column] if r[column] is None else r[column].strip().upper()
        groups.setdefault((name, r.is_target, r.customer_id), []).append(r)
    metrics = []
    for (name, arm, _), rows in groups.items():
        ids = {r.order_id for r in rows} - {None}
        amounts = [r.order_total_amount for r in rows if r.order_total_amount is not None]
        items = [r.items_tt for r in rows if r.items_tt is not None]
        low = {r.order_id for r in rows if r.order_id is not None and r.price_range in ("1", "2", "3")}
        high = {r.order_id for r in rows if r.order_id is not None and r.price_range in ("4", "5")}
        metrics.append({"customer_categorization": name, "is_target": arm, "gmv_per_user": sum(amounts) if amounts else None,
                        "aov": sum(amounts) / len(ids) if amounts and ids else None, "freq": len(ids),
                        "items_per_order": sum(items) / len(ids) if items and ids else None,
                        "freq_low_price_range": len(low), "freq_high_price_range": len(high)})
    want = _brute_force_readout(metrics)
    got = {(r[out], r.metric): r for r in getattr(jobs, job)(spark, sf001).collect()}
    assert set(got) == set(want)
    for key, (n1, n0, m1, m0, t, dof, _) in want.items():
        assert (got[key].n_target, got[key].n_control, got[key].dof) == (n1, n0, dof), key
        assert (got[key].mean_target, got[key].mean_control) == pytest.approx((m1, m0), abs=1e-5), key
        assert got[key].t_statistic == (None if t is None else pytest.approx(t, rel=1e-4, abs=1e-4)), key
