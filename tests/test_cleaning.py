"""Order cleaning: null filter before dedup, latest version per key, repeats and quarantine."""

from collections import Counter

from pyspark.sql import functions as F

from liftlens.operators.cleaning import (
    clean_orders,
    latest_per_key,
    order_quarantine,
    repeated_rows,
    superseded_versions,
)
from liftlens.sources.schemas import ORDER_SCHEMA

COLS = ["order_id", "customer_id", "order_created_at", "order_total_amount"]


def _rows(spark, rows):
    df = spark.createDataFrame(rows, "order_id string, customer_id string, order_created_at string, order_total_amount double")
    return df.withColumns({"items": F.lit(None).cast("string"), "merchant_id": F.lit("m1")})


def test_cleaning_keeps_latest_version_after_dropping_rows_without_customer(spark):
    raw = _rows(spark, [
        ("o1", "c1", "2024-01-01T00:00:00Z", 1.0),
        ("o1", "c1", "2024-01-02T00:00:00Z", 2.0),
        ("o2", "c2", "2024-01-01T00:00:00Z", 3.0),
        ("o2", None, "2024-01-03T00:00:00Z", 4.0),
        ("o3", "c3", "2024-01-01T00:00:00Z", 5.0),
        ("o3", "c3", "2024-01-01T00:00:00Z", 6.0),
        (None, "c4", "2024-01-01T00:00:00Z", 7.0),
        (None, "c5", "2024-01-02T00:00:00Z", 8.0),
        ("o4", "c6", "22/04/2025 13:05", 9.0),
        ("o4", "c6", None, 10.0),
        ("o4", "c6", "2023-01-01T00:00:00-03:00", 11.0),
    ])
    got = {r["order_id"]: (r["customer_id"], r["order_total_amount"]) for r in clean_orders(raw).collect()}
    assert got["o1"] == ("c1", 2.0)
    assert got["o2"] == ("c2", 3.0)
    assert got["o3"][0] == "c3" and got["o3"][1] in (5.0, 6.0)
    assert got[None] == ("c5", 8.0)
    assert got["o4"] == ("c6", 11.0)
    assert len(got) == 5


def test_cleaning_is_idempotent_and_partitioning_independent(spark, sf0001):
    log = spark.read.parquet(f"{sf0001}/order_log.parquet")
    once = clean_orders(log)
    twice = clean_orders(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    shuffled = clean_orders(log.repartition(7, F.rand(3)))
    assert once.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(once).count() == 0


def test_latest_per_key_lets_a_newer_version_without_customer_win(spark):
    raw = _rows(spark, [("o2", "c2", "2024-01-01T00:00:00Z", 3.0), ("o2", None, "2024-01-03T00:00:00Z", 4.0)])
    (row,) = latest_per_key(raw).collect()
    assert row["customer_id"] is None and row["order_total_amount"] == 4.0


def test_superseded_versions_plus_kept_rows_are_all_rows(spark, sf0001):
    log = spark.read.parquet(f"{sf0001}/order_log.parquet").select(*ORDER_SCHEMA.fieldNames())
    with_customer = log.filter(F.col("customer_id").isNotNull())
    kept = latest_per_key(with_customer)
    dropped = superseded_versions(with_customer)
    together = kept.unionByName(dropped)
    assert together.exceptAll(with_customer).count() == 0
    assert with_customer.exceptAll(together).count() == 0


def test_superseded_versions_return_extra_copies_of_the_kept_row(spark):
    raw = _rows(spark, [("o1", "c1", "2024-01-02T00:00:00Z", 2.0)] * 3 + [("o1", "c1", "2024-01-01T00:00:00Z", 1.0)])
    got = Counter(r["order_total_amount"] for r in superseded_versions(raw).collect())
    assert got == Counter({2.0: 2, 1.0: 1})


def test_repeated_rows_count_exact_copies_with_nulls_equal(spark):
    raw = _rows(spark, [("o1", None, None, 1.0)] * 3 + [("o1", None, None, 2.0)])
    got = [(r["order_total_amount"], r["copies"]) for r in repeated_rows(raw).collect()]
    assert got == [(1.0, 3)]


def test_order_quarantine_gives_the_first_failing_check(spark):
    raw = _rows(spark, [
        (None, None, None, 1.0),
        (None, "c1", None, 2.0),
        ("o1", "c1", "bad", 3.0),
        ("o2", "c1", "2024-01-01T00:00:00Z", 4.0),
    ])
    got = {r["order_total_amount"]: r["reason"] for r in order_quarantine(raw).collect()}
    assert got == {1.0: "missing_customer", 2.0: "missing_order_id", 3.0: "bad_timestamp"}


def test_jobs_on_narrow_columns_keep_the_versions_the_full_cleaning_keeps(spark, scratch):
    """Two versions of one order at the same instant and customer: the job amounts and
    counts must follow the version the full cleaning keeps (ties broken by the time text
    before the item list)."""
    from liftlens.plans import jobs

    # Made-up order versions for the test; the second has the greater item list but the
    # smaller amount and a zone written differently for the same instant.
    rows = [
        ("o1", "c1", "m1", "2025-03-04T10:00:00.000Z", 90.0, '[{"quantity":1}]'),
        ("o1", "c1", "m1", "2025-03-04T07:00:00.000-03:00", 10.0, '[{"quantity":2}]'),
        ("o2", "c1", "m1", "2025-03-11T10:00:00Z", 5.0, None),
    ]
    df = spark.createDataFrame(
        rows, "order_id string, customer_id string, merchant_id string, order_created_at string, "
              "order_total_amount double, items string")
    log = spark.createDataFrame([], ORDER_SCHEMA).unionByName(df, allowMissingColumns=True)
    log.coalesce(1).write.parquet(f"{scratch}/order_log.parquet")

    kept = {r["order_id"]: r for r in jobs.clean_orders(spark, scratch).collect()}
    assert kept["o1"]["order_total_amount"] == 90.0
    profile = jobs.customer_lifetime_summary(spark, scratch).collect()
    assert [(r["customer_id"], r["n_orders"], r["gmv"]) for r in profile] == [("c1", 2, 95.0)]
    weeks = sorted((str(r["week"]), r["orders_by_week"]) for r in jobs.weekly_activity(spark, scratch).collect())
    assert weeks == [("2025-03-03", 1), ("2025-03-10", 1)]
