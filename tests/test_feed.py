"""Order-feed lines: strict single-object JSON, typed fields and quarantine reasons."""

import datetime as dt

from liftlens.sources.feed import split_feed

OID = "a" * 64

LINES = {
    1: f'{{"order_id":"{OID}1","customer_id":"c1","order_total_amount":12.5,"order_scheduled":true}}',
    2: f'  {{"order_id":"{OID}2","order_total_amount":"7.25","coupon_code":"X"}}  \r',
    3: "",
    4: "   \r",
    5: f'{{"order_id":"{OID}3"}} trailing',
    6: f'{{"order_id":"{OID}4","customer_id":"c1"',
    7: '{"customer_id":"c9"}',
    8: '{"order_id":""}',
    9: '{"order_id":12345}',
    10: f'[{{"order_id":"{OID}5"}}]',
    11: f'{{"order_id":"{OID}6","customer_id":7,"order_total_amount":"abc","order_scheduled":"true"}}',
    12: f'{{"order_id":"{OID}7"}} {{"order_id":"{OID}8"}}',
}


def test_lines_split_into_valid_rows_and_quarantine(spark):
    rows = [("f1", n, dt.datetime(2025, 3, 3), line) for n, line in LINES.items()]
    feed = spark.createDataFrame(rows, "feed_file string, line_no bigint, arrived_at timestamp, line string")
    valid, bad = split_feed(feed)
    reasons = {r["line_no"]: r["reason"] for r in bad.collect()}
    assert reasons == {3: "blank", 4: "blank", 5: "malformed", 6: "malformed", 7: "missing_order_id",
                       8: "missing_order_id", 9: "missing_order_id", 10: "malformed", 12: "malformed"}
    assert {r["line_no"]: r["line"] for r in bad.collect()}[4] == "   \r"
    got = {r["line_no"]: r for r in valid.collect()}
    assert set(got) == {1, 2, 11}
    assert got[1]["order_total_amount"] == 12.5 and got[1]["order_scheduled"] is True
    assert got[2]["order_total_amount"] == 7.25 and got[2]["customer_id"] is None
    assert got[11]["customer_id"] is None and got[11]["order_total_amount"] is None
    assert got[11]["order_scheduled"] is None


def test_every_line_is_either_parsed_or_quarantined(spark, sf001):
    feed = spark.read.parquet(f"{sf001}/order_feed.parquet")
    valid, bad = split_feed(feed)
    assert valid.count() + bad.count() == feed.count()
    assert valid.select("feed_file", "line_no").intersect(bad.select("feed_file", "line_no")).count() == 0
