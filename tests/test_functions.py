"""Column functions: order instants, weeks, item quantities and numeric text."""

import datetime as dt

from pyspark.sql import functions as F

from liftlens.functions import instant_micros, int_text, items_status, items_total, week_start


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


def test_instants_accept_iso_text_with_and_without_zone(spark):
    base = _one(spark, instant_micros, "2025-03-14T19:22:05.123Z")
    assert base == 1741980125123000
    assert _one(spark, instant_micros, "2025-03-14T16:22:05.123-03:00") == base
    assert _one(spark, instant_micros, "2025-03-14T19:22:05.123") == base
    assert _one(spark, instant_micros, "2025-03-14T19:22:05Z") == base - 123000


def test_instants_reject_other_text(spark):
    for text in ["22/04/2025 13:05", "2025-13-14T19:22:05Z", "", "2025-03-14", None, "2025-03-14T19:22:05.1Z junk"]:
        assert _one(spark, instant_micros, text) is None, text


def test_instants_do_not_depend_on_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        micros = _one(spark, instant_micros, "2025-03-10T00:00:00")
        week = spark.createDataFrame([("2025-03-10T00:00:00Z",)], "v string").select(
            week_start(instant_micros(F.col("v"))).alias("w")).first()["w"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert micros == 1741564800000000
    assert week == dt.date(2025, 3, 10)


def test_week_starts_on_monday_utc(spark):
    rows = spark.createDataFrame(
        [("2024-01-07T23:59:59Z",), ("2024-01-08T00:00:00Z",), ("2024-01-08T02:00:00+03:00",), ("1969-12-31T12:00:00Z",)],
        "v string",
    ).select(week_start(instant_micros(F.col("v"))).alias("w")).collect()
    assert [r["w"] for r in rows] == [dt.date(2024, 1, 1), dt.date(2024, 1, 8), dt.date(2024, 1, 1), dt.date(1969, 12, 29)]


def test_item_totals_read_top_level_quantities_only(spark):
    cases = {
        '[{"quantity":1},{"quantity":"2.5"},{}]': (3.5, "ok"),
        '[7,{"quantity":3}]': (3.0, "ok"),
        '[{"quantity":1,"addition":[{"quantity":9}]}]': (1.0, "ok"),
        '[{"quantity":"NaN"},{"quantity":true},{"quantity":null}]': (None, "no_quantity"),
        "[{}]": (None, "no_quantity"),
        "[]": (None, "empty"),
        "bad": (None, "not_array"),
        '[{"quantity":1},{"na': (None, "not_array"),
        '{"quantity":4}': (None, "not_array"),
        None: (None, "null"),
    }
    df = spark.createDataFrame([(k,) for k in cases], "items string").select(
        "items", items_total(F.col("items")).alias("t"), items_status(F.col("items")).alias("s"))
    got = {r["items"]: (r["t"], r["s"]) for r in df.collect()}
    assert got == cases


def test_int_text_reads_trimmed_integers_only(spark):
    values = [" 3 ", "4", "2.0", "x", None, "\t5\r"]
    got = [r["r"] for r in spark.createDataFrame([(v,) for v in values], "v string")
           .select(int_text(F.col("v")).alias("r")).collect()]
    assert got == [3, 4, None, None, None, 5]


def test_strip_ws_removes_ascii_white_space_only(spark):
    from liftlens.functions.text import strip_ws

    texts = [" \t\n\u000b\f\r 12 \r\n", "\u00a07\u00a0", "", None, "a b"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(strip_ws(F.col("t"))).collect()]
    assert got == ["12", "\u00a07\u00a0", "", None, "a b"]


def test_item_lists_must_be_one_json_array_of_objects(spark):
    # Made-up item lists: a string element holding object text, trailing text, two
    # arrays, a repeated key and mixed element types.
    cases = [
        ('["{\\"quantity\\":3}", {"quantity": 2}]', 2.0, "ok"),
        ('[{"quantity": 2}] junk', None, "not_array"),
        ('[{"quantity": 1}] [2]', None, "not_array"),
        ('[{"quantity": 1}], [{"quantity": 2}]', None, "not_array"),
        ('"[{\\"quantity\\": 1}]"', None, "not_array"),
        ('[{"quantity": 1, "quantity": 5}]', 1.0, "ok"),
        ('[ {"quantity": " 4 "}, 7, null, {"quantity": true}, {"quantity": 1.5e1} ]', 19.0, "ok"),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "items string")
    got = df.select(items_total(F.col("items")).alias("t"), items_status(F.col("items")).alias("s")).collect()
    assert [(r["t"], r["s"]) for r in got] == [(c[1], c[2]) for c in cases]
