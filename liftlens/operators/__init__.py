"""DataFrame operators of the A/B-test analysis. Each takes and returns DataFrames and
works with ``DataFrame.transform``; none collects data to the Spark driver."""

from liftlens.operators.cleaning import (
    clean_orders,
    latest_per_key,
    order_quarantine,
    repeated_rows,
    superseded_versions,
)
from liftlens.operators.density import approx_kernel_density, kernel_density
from liftlens.operators.enrich import attach_arm, attach_merchant, attach_segment, enrich_orders
from liftlens.operators.items import exploded_items, item_quality_report, item_totals, with_items_total
from liftlens.operators.lifecycle import (
    activity_gaps,
    approx_weekly_frequency,
    lifecycle_segments,
    weekly_activity,
    weekly_frequency,
    with_week,
)
from liftlens.operators.metrics import METRICS, customer_metrics, metrics_long
from liftlens.operators.ttest import arm_summary, flag_lift, lookup_results, segmented_t_test, t_test

__all__ = [
    "clean_orders",
    "latest_per_key",
    "order_quarantine",
    "repeated_rows",
    "superseded_versions",
    "approx_kernel_density",
    "kernel_density",
    "attach_arm",
    "attach_merchant",
    "attach_segment",
    "enrich_orders",
    "exploded_items",
    "item_quality_report",
    "item_totals",
    "with_items_total",
    "activity_gaps",
    "approx_weekly_frequency",
    "lifecycle_segments",
    "weekly_activity",
    "weekly_frequency",
    "with_week",
    "METRICS",
    "customer_metrics",
    "metrics_long",
    "arm_summary",
    "flag_lift",
    "lookup_results",
    "segmented_t_test",
    "t_test",
]
