"""Density curves, the cumulative and whole-period t-tests, approximate views, feed delays
and the table loader, each compared with a brute-force computation on the sf0.01 tables."""

import math
import re
from datetime import datetime, timezone

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from liftlens.operators.metrics import METRICS
from liftlens.plans import jobs

ISO = re.compile(r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?$")


def _curves(samples):
    """Exact Gaussian KDE per group with numpy: {(group, point): (x, density)}."""
    out = {}
    for key, values in samples.items():
        v = np.array(values, dtype=float)
        n = len(v)
        if n < 2 or v.std(ddof=1) == 0:
            continue
        h = v.std(ddof=1) * n ** -0.2
        lo, hi = v.min(), v.max()
        xs = lo - 3 * h + np.arange(200) * (hi - lo + 6 * h) / 199
        dens = np.exp(-0.5 * ((xs[:, None] - v[None, :]) / h) ** 2).sum(axis=1) / (n * h * math.sqrt(2 * math.pi))
        for i in range(200):
            out[(*key, i)] = (xs[i], dens[i])
    return out


def _compare_curves(rows, want, key_cols):
    got = {tuple(r[c] for c in key_cols) + (r["point"],): (r["x"], r["density"]) for r in rows}
    assert set(got) == set(want)
    for k, (x, d) in want.items():
        assert got[k][0] == pytest.approx(x, rel=1e-9, abs=1e-9), k
        assert got[k][1] == pytest.approx(d, rel=1e-7, abs=1e-15), k


@pytest.fixture(scope="module")
def metrics(spark, sf001):
    return jobs.customer_metrics_job(spark, sf001).collect()


def test_kernel_density_matches_numpy(spark, sf001):
    samples = {}
    for r in jobs.cohort_slice(spark, sf001).collect():
        samples.setdefault((r["customer_categorization"], r["is_target"]), []).append(r["gmv_per_user"])
    want = _curves(samples)
    assert want
    _compare_curves(jobs.kernel_density(spark, sf001).collect(), want, ["customer_categorization", "is_target"])


def test_density_all_groups_matches_numpy(spark, sf001, metrics):
    samples = {}
    for r in metrics:
        if r["is_target"] not in ("target", "control"):
            continue
        for m in METRICS:
            if r[m] is not None and r[m] == r[m]:
                samples.setdefault((r["customer_categorization"], m, r["is_target"]), []).append(float(r[m]))
    want = _curves(samples)
    _compare_curves(jobs.density_all_groups(spark, sf001).collect(), want,
                    ["customer_categorization", "metric", "is_target"])


def test_approximate_density_is_within_its_tolerance(spark, sf001):
    keys = ["customer_categorization", "is_target", "point"]
    exact = {tuple(r[k] for k in keys): r for r in jobs.kernel_density(spark, sf001).collect()}
    approx = {tuple(r[k] for k in keys): r for r in jobs.approx_kernel_density_job(spark, sf001).collect()}
    assert set(exact) == set(approx)
    peak = {}
    for k, r in exact.items():
        peak[k[:2]] = max(peak.get(k[:2], 0.0), r["density"])
    for k, r in exact.items():
        assert approx[k]["x"] == pytest.approx(r["x"], rel=1e-9, abs=1e-9)
        tol = max(0.01 * r["density"], 1e-4 * peak[k[:2]])
        assert abs(approx[k]["density"] - r["density"]) <= tol, k


def test_distribution_comparison_pairs_curves_with_the_readout(spark, sf001):
    rows = jobs.distribution_comparison(spark, sf001).collect()
    lookup = {r["customer_categorization"]: r for r in jobs.result_lookup(spark, sf001).collect()}
    curves = {(r["customer_categorization"], r["is_target"], r["point"]): r["density"]
              for r in jobs.kernel_density(spark, sf001).collect()}
    assert len(rows) == len(curves)
    for r in rows:
        assert r["density"] == curves[(r["customer_categorization"], r["is_target"], r["point"])]
        assert r["cap"] == {"new": 100.0, "active": 500.0}[r["customer_categorization"]]
        ref = lookup[r["customer_categorization"]]
        assert (r["t_statistic"], r["p_value"]) == (ref["t_statistic"], ref["p_value"])
        if ref["t_statistic"] is not None:
            assert r["caption"] == f"t = {ref['t_statistic']:.2f}, p = {ref['p_value']:.4f}"


def test_cumulative_readout_equals_the_readout_of_orders_up_to_each_week(spark, sf001):
    from liftlens.operators.metrics import customer_metrics
    from liftlens.operators.ttest import segmented_t_test
    from liftlens.plans import readout
    from liftlens.sources.tables import read_source

    cumulative = jobs.cumulative_weekly_readout(spark, sf001)
    weeks = sorted(r[0] for r in cumulative.select("as_of_week").distinct().collect())
    segment_weeks = sorted(r[0] for r in jobs.lifecycle_segments(spark, sf001)
                           .filter(F.col("week").isNotNull()).select("week").distinct().collect())
    assert weeks == segment_weeks
    enriched = readout.enriched_orders(read_source(spark, sf001, "order_log"),
                                       read_source(spark, sf001, "assignment_archives"),
                                       read_source(spark, sf001, "merchants"), keep_week=True)
    cols = [c for c in cumulative.columns if c != "as_of_week"]
    for w in [weeks[0], weeks[len(weeks) // 2], weeks[-1]]:
        upto = enriched.filter(F.col("week").isNotNull() & (F.col("week") <= F.lit(w)))
        want = {(r[0], r[1]): r for r in segmented_t_test(customer_metrics(upto)).select(*cols).collect()}
        got = {(r[0], r[1]): r for r in cumulative.filter(F.col("as_of_week") == F.lit(w)).select(*cols).collect()}
        assert set(got) == set(want), w
        for key, row in want.items():
            for c in cols[2:]:
                if isinstance(row[c], float):
                    assert got[key][c] == pytest.approx(row[c], rel=1e-9, abs=1e-12), (w, key, c)
                else:
                    assert got[key][c] == row[c], (w, key, c)


def test_approximate_weekly_counts_are_exact_below_a_thousand(spark, sf001):
    activity = jobs.weekly_activity(spark, sf001).collect()
    exact = {}
    for r in activity:
        o, c = exact.get(r["week"], (0, 0))
        exact[r["week"]] = (o + r["orders_by_week"], c + 1)
    approx = {r["week"]: r for r in jobs.approx_weekly_frequency(spark, sf001).collect()}
    assert set(approx) == set(exact)
    for week, (o, c) in exact.items():
        r = approx[week]
        for est, true in [(r["n_orders_est"], o), (r["n_customers_est"], c)]:
            if true < 1000:
                assert est == true, week
            else:
                assert abs(est - true) <= 0.02 * true, week


def test_approximate_quantiles_are_sample_values_of_the_right_rank(spark, sf001, metrics):
    samples = {}
    for r in metrics:
        if r["is_target"] in ("target", "control"):
            for m in METRICS:
                if r[m] is not None and r[m] == r[m]:
                    samples.setdefault((r["customer_categorization"], r["is_target"], m), []).append(float(r[m]))
    got = {(r["customer_categorization"], r["is_target"], r["metric"]): r
           for r in jobs.approx_metric_quantiles(spark, sf001).collect()}
    assert set(got) == set(samples)
    for key, values in samples.items():
        v = sorted(values)
        n = len(v)
        assert got[key]["n"] == n
        for q, col in [(0.5, "q50"), (0.9, "q90"), (0.99, "q99")]:
            value = got[key][col]
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == value]
            assert ranks, (key, col)
            assert min(abs(rk - target) for rk in ranks) <= 0.01 * n + 1e-9, (key, col)


def _instant(text):
    m = ISO.match(text or "")
    if not m:
        return None
    frac = (m.group(2) or ".0")[1:][:6].ljust(6, "0")
    zone = m.group(3) or "Z"
    base = datetime.fromisoformat(m.group(1) + "+00:00")
    offset = 0 if zone == "Z" else (1 if zone[0] == "+" else -1) * (int(zone[1:3]) * 3600 + int(zone[4:6]) * 60)
    return (base - datetime(1970, 1, 1, tzinfo=timezone.utc)).total_seconds() * 1_000_000 + int(frac) - offset * 1_000_000


def test_feed_arrival_delays_match_brute_force(spark, sf001):
    want = {}
    for r in jobs.scan_order_feed(spark, sf001).collect():
        arrived = r["arrived_at"].astimezone(timezone.utc)
        day = arrived.date()
        n, late, mx = want.get(day, (0, 0, None))
        inst = _instant(r["order_created_at"])
        if inst is not None:
            arrived_us = (arrived - datetime(1970, 1, 1, tzinfo=timezone.utc)) // __import__("datetime").timedelta(microseconds=1)
            delay = arrived_us - inst
            late += delay > 86_400_000_000
            mx = delay if mx is None else max(mx, delay)
        want[day] = (n + 1, late, mx)
    got = {r["arrival_date"]: r for r in jobs.feed_arrival_delays(spark, sf001).collect()}
    assert set(got) == set(want)
    for day, (n, late, mx) in want.items():
        r = got[day]
        assert (r["n_lines"], r["n_late"]) == (n, late), day
        assert r["max_delay_seconds"] == (None if mx is None else math.floor(mx / 1_000_000)), day


def test_load_source_tables_registers_four_tables_with_their_sizes(spark, sf001):
    first = {r["table_name"]: r for r in jobs.load_source_tables(spark, sf001).collect()}
    again = {r["table_name"]: r for r in jobs.load_source_tables(spark, sf001).collect()}
    assert first == again
    assert {k: v["n_columns"] for k, v in first.items()} == {"order": 6, "consumer": 7, "restaurant": 12, "ab_test_ref": 2}
    sizes = {
        "order": jobs.clean_orders(spark, sf001).count(),
        "consumer": jobs.scan_consumers_csv(spark, sf001).count(),
        "restaurant": jobs.scan_merchants_csv(spark, sf001).count(),
        "ab_test_ref": jobs.scan_assignment_archives(spark, sf001).count(),
    }
    assert {k: v["n_rows"] for k, v in first.items()} == sizes
    for name, n in sizes.items():
        assert spark.table(name).count() == n
