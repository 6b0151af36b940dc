"""Jobs over enriched orders, customer metrics and assignments compared with DuckDB SQL
that states their results.

DuckDB cannot unpack the assignment archives, so the customer-to-arm rows found by the
archive scan (tested on its own in test_archives.py) are handed to it as a view.
"""

import math

import duckdb
import pytest

from liftlens.plans import jobs
from liftlens.plans.sql import load_sql

# Job name -> SQL file stating its result.
CASES = [
    ("enriched_orders", "enriched_order_rows"),
    ("customer_metrics_job", "segment_arm_customer_metrics"),
    ("join_arm", "clean_order_arms"),
    ("price_band_mix_by_arm", "band_orders_by_segment_arm"),
    ("merchant_arm_totals", "merchant_arm_order_totals"),
    ("weekly_segment_arm_totals", "week_segment_arm_totals"),
    ("cap_exceedances", "customers_above_view_caps"),
    ("cohort_slice", "customers_within_view_caps"),
    ("assignment_balance", "label_order_counts"),
    ("referential_gaps", "clean_order_lookup_gaps"),
    ("assignment_conflicts", "ambiguous_assignments"),
]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sorted(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark, data_root):
    folder = data_root / request.param
    if not folder.exists():
        pytest.skip(f"no {request.param} tables")
    con = duckdb.connect()
    for t in ["order_log", "merchants"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    arms = jobs.scan_assignment_archives(spark, str(folder)).toPandas()
    con.register("assignments", arms)
    return str(folder), con


@pytest.mark.parametrize("job,sql", CASES)
def test_job_matches_sql(spark, tables, job, sql):
    folder, con = tables
    expected = _sorted(con.sql(load_sql(sql)).fetchall())
    got = _sorted(tuple(r) for r in getattr(jobs, job)(spark, folder).collect())
    assert len(got) == len(expected)
    assert got == expected
