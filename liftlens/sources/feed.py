"""The order feed: later deliveries of order versions, one JSON text line per row.

A line is valid when, with surrounding white space removed, it is exactly one JSON
object whose ``order_id`` is a non-empty string. Spark's JSON readers stop after the
first value and would accept ``{"a":1} junk``, so each line is parsed wrapped in
``[ ... ]``: trailing text then makes the array malformed, and a second value makes it
longer than one element.

Fields are matched by exact name and typed strictly: text fields take JSON strings
only, ``order_total_amount`` takes a number or decimal text, ``order_scheduled`` takes
``true``/``false``. Parsing uses Spark's variant type, so it runs in the JVM for batch
and streaming inputs alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftlens.functions.json import END, marked
from liftlens.functions.text import is_decimal_text, strip_ws
from liftlens.sources.schemas import ORDER_FIELDS

_NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"

FEED_KEYS = ["feed_file", "line_no", "arrived_at"]


def _wrapped(line: Column) -> Column:
    return F.call_function("try_parse_json", marked(strip_ws(line)))


def _field(doc: Column, name: str) -> Column:
    return F.call_function("variant_get", doc, F.lit(f"$[0].{name}"))


def _field_type(doc: Column, name: str) -> Column:
    return F.call_function("schema_of_variant", _field(doc, name))


def _get(doc: Column, name: str, type_name: str) -> Column:
    return F.call_function("try_variant_get", doc, F.lit(f"$[0].{name}"), F.lit(type_name))


def _string_field(doc: Column, name: str) -> Column:
    return F.when(_field_type(doc, name) == "STRING", _get(doc, name, "string"))


def _amount_field(doc: Column, name: str) -> Column:
    kind = _field_type(doc, name)
    text = strip_ws(_get(doc, name, "string"))
    return (
        F.when(kind.rlike(_NUMERIC_VARIANT), _get(doc, name, "double"))
        .when((kind == "STRING") & is_decimal_text(text), text.try_cast("double"))
    )


def _boolean_field(doc: Column, name: str) -> Column:
    return F.when(_field_type(doc, name) == "BOOLEAN", _get(doc, name, "boolean"))


def with_parsed_line(feed: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``_doc`` (the wrapped variant) and ``reason`` (NULL for a valid line).

    reason is 'blank' for an empty line, 'malformed' when the line is not one JSON
    object, and 'missing_order_id' for an object without a non-empty string order_id.
    """
    line = F.col(line_col)
    trimmed = strip_ws(line)
    doc = _wrapped(line)
    elements = F.call_function("try_variant_get", doc, F.lit("$"), F.lit("array<variant>"))
    end = F.call_function("try_variant_get", doc, F.lit("$[1]"), F.lit("string"))
    single_object = trimmed.startswith("{") & (F.size(elements) == 2) & (end == END)
    order_id = _string_field(doc, "order_id")
    reason = (
        F.when(line.isNull() | (trimmed == ""), F.lit("blank"))
        .when(~F.coalesce(single_object, F.lit(False)), F.lit("malformed"))
        .when(order_id.isNull() | (F.length(order_id) == 0), F.lit("missing_order_id"))
    )
    return feed.withColumns({"_doc": doc, "reason": reason})


def typed_order_fields(doc_col: str = "_doc") -> list[Column]:
    """The 13 order fields read from a parsed feed line, strictly typed."""
    doc = F.col(doc_col)
    out = []
    for name, dtype in ORDER_FIELDS:
        if dtype.typeName() == "double":
            out.append(_amount_field(doc, name).alias(name))
        elif dtype.typeName() == "boolean":
            out.append(_boolean_field(doc, name).alias(name))
        else:
            out.append(_string_field(doc, name).alias(name))
    return out


def parse_feed(feed: DataFrame) -> DataFrame:
    """Valid feed lines as typed order rows keyed by (feed_file, line_no)."""
    parsed = with_parsed_line(feed)
    return parsed.filter(F.col("reason").isNull()).select(
        *[F.col(c) for c in FEED_KEYS], *typed_order_fields()
    )


def quarantine_feed(feed: DataFrame) -> DataFrame:
    """Feed lines that cannot be merged, returned exactly as delivered with a reason."""
    parsed = with_parsed_line(feed)
    return parsed.filter(F.col("reason").isNotNull()).select(*FEED_KEYS, "line", "reason")


def split_feed(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both halves of the feed from one parse: (valid typed rows, quarantined lines)."""
    parsed = with_parsed_line(feed)
    valid = parsed.filter(F.col("reason").isNull()).select(
        *[F.col(c) for c in FEED_KEYS], *typed_order_fields()
    )
    bad = parsed.filter(F.col("reason").isNotNull()).select(*FEED_KEYS, "line", "reason")
    return valid, bad
