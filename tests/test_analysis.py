"""Follow-up analyses checked against brute-force pandas versions on the small tables."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from liftlens.operators import analysis
from liftlens.operators.cleaning import ACTIVITY_COLUMNS, clean_orders
from liftlens.operators.lifecycle import lifecycle_segments, weekly_activity
from liftlens.sources.archives import scan_archive_rows


@pytest.fixture(scope="module")
def small(spark, sf0001):
    orders = clean_orders(spark.read.parquet(f"{sf0001}/order_log.parquet"), columns=ACTIVITY_COLUMNS)
    activity = weekly_activity(orders)
    segments = lifecycle_segments(orders)
    assignments = scan_archive_rows(spark.read.parquet(f"{sf0001}/assignment_archives.parquet"))
    return {
        "activity": activity,
        "segments": segments,
        "assignments": assignments,
        "act_pd": activity.toPandas(),
        "ab_pd": assignments.toPandas(),
    }


def test_stratified_assignment_balances_each_segment(spark, sf001):
    orders = clean_orders(spark.read.parquet(f"{sf001}/order_log.parquet"), columns=ACTIVITY_COLUMNS)
    segments = lifecycle_segments(orders)
    # Keep each customer's latest label and move it to one common week, so the latest week
    # holds many customers and the balance check covers every segment.
    many = segments.groupBy("customer_id").agg(
        F.max_by("customer_categorization", "week").alias("customer_categorization")
    ).withColumn("week", F.lit("2025-01-06").cast("date"))
    out = analysis.stratified_assignment(many, buckets=8).toPandas()
    assert out["customer_id"].is_unique
    counts = out.groupby(["customer_categorization", "is_target"]).size().unstack(fill_value=0)
    assert (abs(counts["target"] - counts["control"]) <= 1).all()
    assert len(out) == many.select("customer_id").distinct().count()


def test_weekly_retention_matches_brute_force(small):
    got = analysis.weekly_retention_by_arm(small["activity"], small["assignments"]).toPandas()
    act = small["act_pd"].dropna(subset=["week"])
    last = act["week"].max()
    ab = small["ab_pd"][small["ab_pd"]["is_target"].isin(["target", "control"])].drop_duplicates()
    weeks = set(zip(act["customer_id"], act["week"]))
    rows = []
    for (c, w) in weeks:
        if w >= last:
            continue
        for arm in ab[ab["customer_id"] == c]["is_target"]:
            rows.append((w, arm, (c, w + pd.Timedelta(days=7)) in weeks))
    exp = pd.DataFrame(rows, columns=["week", "is_target", "ret"]).groupby(["week", "is_target"]).agg(
        n_active=("ret", "size"), n_retained=("ret", "sum")).reset_index()
    merged = got.merge(exp, on=["week", "is_target"], suffixes=("", "_exp"))
    assert len(merged) == len(exp) == len(got)
    assert (merged["n_active"] == merged["n_active_exp"]).all()
    assert (merged["n_retained"] == merged["n_retained_exp"]).all()


def test_cohort_matrix_week_zero_is_the_cohort_size(small):
    got = analysis.cohort_retention_matrix(small["activity"], small["assignments"]).toPandas()
    act = small["act_pd"].dropna(subset=["week"])
    first = act.groupby("customer_id")["week"].min().rename("cohort_week").reset_index()
    ab = small["ab_pd"][small["ab_pd"]["is_target"].isin(["target", "control"])].drop_duplicates()
    exp = first.merge(ab, on="customer_id").groupby(["cohort_week", "is_target"]).size()
    zero = got[got["weeks_since"] == 0].set_index(["cohort_week", "is_target"])["n_customers"]
    assert zero.sort_index().tolist() == exp.sort_index().tolist()


def test_segment_transitions_count_every_non_first_row(small):
    got = analysis.segment_transitions(small["segments"]).toPandas()
    n_rows = small["segments"].count()
    n_customers = small["segments"].select("customer_id").distinct().count()
    assert got["n"].sum() == n_rows - n_customers
