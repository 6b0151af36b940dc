"""Analyses by first week and loyalty targets against brute-force versions."""

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone
from zoneinfo import ZoneInfo

import pytest

from liftlens.operators.metrics import METRICS
from liftlens.plans import jobs


@pytest.fixture(scope="module")
def weeks(spark, sf001):
    found = defaultdict(set)
    for r in jobs.weekly_activity(spark, sf001).collect():
        if r.week is not None:
            found[r.customer_id].add(r.week)
    return found


@pytest.fixture(scope="module")
def arms(spark, sf001):
    found = defaultdict(set)
    for r in jobs.scan_assignment_archives(spark, sf001).collect():
        if r.is_target in ("target", "control"):
            found[r.customer_id].add(r.is_target)
    return found


def test_retention_matrix_and_curve(spark, sf001, weeks, arms):
    cells = Counter((min(own), arm, (w - min(own)).days // 7) for c, own in weeks.items() for arm in arms[c] for w in own)
    got = {(r.cohort_week, r.is_target, r.weeks_since): r.n_customers for r in jobs.cohort_retention_matrix(spark, sf001).collect()}
    assert got == cells

    busy = Counter(w for own in weeks.values() for w in own)
    last = max(w for w, n in busy.items() if 10 * n >= max(busy.values()))
    seen, back = Counter(), Counter()
    for c, own in weeks.items():
        for k in range(1, (last - min(own)).days // 7 + 1):
            for arm in arms[c]:
                seen[k, arm] += 1
                back[k, arm] += min(own) + timedelta(weeks=k) in own
    rows = {r.weeks_since: r for r in jobs.retention_curve_test(spark, sf001).collect()}
    assert set(rows) == {k for k, _ in seen}
    for k, r in rows.items():
        n, m, a, b = seen[k, "target"], seen[k, "control"], back[k, "target"], back[k, "control"]
        assert (r.n_target, r.n_control, r.retained_target, r.retained_control) == (n, m, a, b)
        share = (a + b) / (n + m)
        if n and m and 0 < share < 1:
            z = (a / n - b / m) / math.sqrt(share * (1 - share) * (1 / n + 1 / m))
            assert r.z_statistic == pytest.approx(z, abs=1e-12)
            assert r.p_value == pytest.approx(math.erfc(abs(z) / math.sqrt(2)), abs=1e-12)
        else:
            assert r.z_statistic is None and r.p_value is None


def test_loyalty_targets(spark, sf001):
    latest = {}
    for r in jobs.lifecycle_segments(spark, sf001).collect():
        if r.week is not None and (r.customer_id not in latest or latest[r.customer_id][0] < r.week):
            latest[r.customer_id] = (r.week, r.customer_categorization)
    log = spark.read.parquet(f"{sf001}/order_log.parquet")
    from liftlens.operators.cleaning import clean_orders

    places, hours = defaultdict(Counter), defaultdict(Counter)
    for r in clean_orders(log, extra_columns=("merchant_timezone",)).filter("order_id is not null").collect():
        places[r.customer_id][r.merchant_id] += r.merchant_id is not None
        try:
            instant = datetime.fromisoformat(r.order_created_at)
            instant = instant if instant.tzinfo else instant.replace(tzinfo=timezone.utc)
            hours[r.customer_id][instant.astimezone(ZoneInfo(r.merchant_timezone)).hour] += 1
        except (TypeError, ValueError, KeyError):
            continue

    def top(counts):
        counts = {k: n for k, n in counts.items() if n}
        return min(counts.items(), key=lambda x: (-x[1], x[0])) if counts else (None, 0)

    expected = {(c, label, *top(places[c]), *top(hours[c])) for c, (_, label) in latest.items() if label in ("active", "active engaged")}
    assert {tuple(r) for r in jobs.loyalty_offer_targets(spark, sf001).collect()} == expected


def test_first_week_readout(spark, sf001, weeks):
    from liftlens.operators.metrics import customer_metrics
    from liftlens.operators.ttest import segmented_t_test
    from liftlens.plans import readout

    tables = [spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("order_log", "assignment_archives", "merchants")]
    enriched = readout.enriched_orders(*tables, keep_week=True).filter("week is not null")
    cohort = Counter(min(own) for own in weeks.values()).most_common(1)[0][0]
    members = spark.createDataFrame([(c,) for c, own in weeks.items() if min(own) == cohort], "customer_id string")
    own = enriched.join(members, "customer_id").cache()
    got = {(r.period, r.metric): r for r in jobs.readout_by_first_week_cohort(spark, sf001).collect() if r.cohort_week == cohort}
    assert len(got) == 3 * len(METRICS)
    for period, rows in (("all", own), ("first", own.filter(own.week == cohort)), ("later", own.filter(own.week > cohort))):
        plain = rows.selectExpr("*", "0 as one")
        for want in segmented_t_test(customer_metrics(plain, ["one"]), ["one"]).collect():
            r = got[period, want.metric]
            assert (r.n_target, r.n_control, r.dof) == (want.n_target, want.n_control, want.dof)
            assert (r.mean_target, r.mean_control, r.t_statistic, r.p_value) == pytest.approx(
                (want.mean_target, want.mean_control, want.t_statistic, want.p_value), rel=1e-9)
