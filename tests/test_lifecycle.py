"""Lifecycle segmentation of one customer's active weeks."""

import datetime as dt

from liftlens.operators.lifecycle import lifecycle_segments, weekly_frequency


def _orders(spark, times):
    rows = [(f"o{i}", "c1", t, 1.0, None, "m1") for i, t in enumerate(times)]
    return spark.createDataFrame(
        rows, "order_id string, customer_id string, order_created_at string, order_total_amount double, items string, merchant_id string"
    )


WEEKS = (
    ["2024-01-01T10:00:00Z", "2024-01-03T10:00:00Z", "2024-01-07T23:59:59Z"]
    + ["2024-01-08T00:00:00Z", "2024-01-09T00:00:00Z"]
    + ["2024-01-15T00:00:00Z", "2024-01-29T00:00:00Z", "2024-02-19T00:00:00Z", "2024-03-18T00:00:00Z"]
)


def test_each_gap_gets_its_label(spark):
    got = [
        (r["week"], r["orders_by_week"], r["orders_last_week"], r["week_diff"], r["customer_categorization"])
        for r in lifecycle_segments(_orders(spark, WEEKS)).orderBy("week").collect()
    ]
    assert got == [
        (dt.date(2024, 1, 1), 3, None, None, "new"),
        (dt.date(2024, 1, 8), 2, 3, 1.0, "active engaged"),
        (dt.date(2024, 1, 15), 1, 2, 1.0, "active"),
        (dt.date(2024, 1, 29), 1, 1, 2.0, "early churn"),
        (dt.date(2024, 2, 19), 1, 1, 3.0, "middle churn"),
        (dt.date(2024, 3, 18), 1, 1, 4.0, "late/lost churn"),
    ]


def test_an_order_without_instant_makes_the_first_real_week_others(spark):
    rows = lifecycle_segments(_orders(spark, WEEKS + [None])).orderBy("week").collect()
    assert rows[0]["week"] is None and rows[0]["customer_categorization"] == "new"
    assert rows[1]["week"] == dt.date(2024, 1, 1) and rows[1]["customer_categorization"] == "others"


def test_each_customer_has_exactly_one_new_week(spark, sf0001):
    from liftlens.operators.cleaning import clean_orders

    seg = lifecycle_segments(clean_orders(spark.read.parquet(f"{sf0001}/order_log.parquet")))
    per_customer = seg.groupBy("customer_id").agg({"customer_categorization": "count"})
    news = seg.filter("customer_categorization = 'new'").groupBy("customer_id").count()
    assert news.filter("count <> 1").count() == 0
    assert news.count() == per_customer.count()


def test_weekly_frequency_rounds_half_up_exactly(spark):
    # Week one: 5 orders from 4 customers = 1.25 -> 1.3; week two: 1 order, 1 customer.
    rows = [(f"o{i}", f"c{i % 4}", "2024-01-02T00:00:00Z", 1.0, None, "m") for i in range(5)]
    rows.append(("p1", "c9", "2024-01-09T00:00:00Z", 1.0, None, "m"))
    df = spark.createDataFrame(rows, "order_id string, customer_id string, order_created_at string, order_total_amount double, items string, merchant_id string")
    got = {r["week"]: r["freq"] for r in weekly_frequency(df).collect()}
    assert got == {dt.date(2024, 1, 1): 1.3, dt.date(2024, 1, 8): 1.0}
