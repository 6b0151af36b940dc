"""Customer metrics: row sums against distinct order counts, and join repeats."""

import pytest

from liftlens.operators.metrics import customer_metrics, metrics_long

SCHEMA = ("customer_categorization string, is_target string, customer_id string, order_id string, "
          "order_total_amount double, items_tt double, price_range string")


def _metrics(spark, rows):
    return {r["customer_id"]: r.asDict() for r in customer_metrics(spark.createDataFrame(rows, SCHEMA)).collect()}


BASE = [
    ("new", "target", "c1", "o1", 10.0, 2.0, "1"),
    ("new", "target", "c1", "o2", 20.0, None, "4"),
    ("new", "target", "c1", "o3", 20.0, 3.0, None),
]


def test_metrics_of_one_customer(spark):
    m = _metrics(spark, BASE)["c1"]
    assert m["gmv_per_user"] == 50.0
    assert m["aov"] == pytest.approx(16.66667)
    assert m["freq"] == 3
    assert m["items_per_order"] == pytest.approx(1.66667)
    assert (m["freq_low_price_range"], m["freq_high_price_range"]) == (1, 1)


def test_a_repeated_merchant_inflates_sums_but_not_counts(spark):
    m = _metrics(spark, BASE + [("new", "target", "c1", "o1", 10.0, 2.0, "5")])["c1"]
    assert m["gmv_per_user"] == 60.0
    assert m["aov"] == 20.0
    assert m["freq"] == 3
    assert m["items_per_order"] == pytest.approx(2.33333)
    assert (m["freq_low_price_range"], m["freq_high_price_range"]) == (1, 2)


def test_orders_without_id_count_in_sums_only(spark):
    m = _metrics(spark, [("new", None, "c2", None, 5.0, None, " 2 ")])["c2"]
    assert m["gmv_per_user"] == 5.0 and m["freq"] == 0 and m["aov"] is None
    assert m["items_per_order"] is None and m["freq_low_price_range"] == 0


def test_long_form_has_six_rows_per_customer_row(spark):
    long = metrics_long(customer_metrics(spark.createDataFrame(BASE, SCHEMA)))
    assert long.count() == 6
    assert {r["metric"] for r in long.collect()} == {
        "gmv_per_user", "aov", "freq", "items_per_order", "freq_low_price_range", "freq_high_price_range"}
