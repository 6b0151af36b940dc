"""Item lists: the ``items`` column holds a JSON array of item objects as text.

Only the top-level ``quantity`` of each element that is a JSON object counts. Add-ons
nested inside an element carry their own quantities, which are not read. A quantity is
usable when it is a JSON number or text holding a decimal number.

The list is parsed once, wrapped in ``[ ... ]`` into Spark's variant type: Spark's JSON
readers stop after the first value, and the wrapper makes trailing text malformed, so the
text must be exactly one JSON array. Variant elements keep their JSON type, so a string
element whose text looks like an object is not taken for one. Objects with a repeated
key fail the variant parse; only for those rows the list is read as element texts
instead (evaluated lazily, so other rows pay nothing for it).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from liftlens.functions.json import END, marked
from liftlens.functions.text import is_decimal_text, strip_ws


def item_elements(items: Column) -> Column:
    """Top-level elements of a JSON array as JSON text; NULL for NULL, malformed or non-array input."""
    return F.from_json(items, "array<string>")


def element_quantity(element: Column) -> Column:
    """Top-level ``quantity`` of one element as a double; NULL when unusable or not an object."""
    is_object = strip_ws(element).startswith("{")
    raw = strip_ws(F.get_json_object(element, "$.quantity"))
    return F.when(is_object & is_decimal_text(raw), raw.try_cast("double"))


_NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def _variant_type(v: Column) -> Column:
    return F.call_function("schema_of_variant", v)


def _variant_quantity(element: Column) -> Column:
    """Top-level ``quantity`` of one variant element as a double, as in :func:`element_quantity`.

    The path ``$.quantity`` only exists on objects, so other elements (strings included)
    give NULL without inspecting their structure; only the quantity value's own type is
    read.
    """
    q = F.call_function("try_variant_get", element, F.lit("$.quantity"), F.lit("variant"))
    kind = _variant_type(q)
    text = strip_ws(F.call_function("try_variant_get", q, F.lit("$"), F.lit("string")))
    return (
        F.when(kind.rlike(_NUMERIC_VARIANT), F.call_function("try_variant_get", q, F.lit("$"), F.lit("double")))
        .when((kind == "STRING") & is_decimal_text(text), text.try_cast("double"))
    )


def _wrapped(items: Column, schema: str) -> Column:
    return F.from_json(marked(items), schema)


def item_quantities(items: Column) -> Column:
    """Quantity of every top-level element in order (NULL where unusable); NULL when the
    text is not exactly one JSON array."""
    outer = _wrapped(items, "array<variant>")
    elements = F.call_function("try_variant_get", F.get(outer, F.lit(0)), F.lit("$"), F.lit("array<variant>"))
    typed = F.transform(elements, _variant_quantity)
    end = F.call_function("try_variant_get", F.get(outer, F.lit(1)), F.lit("$"), F.lit("string"))
    is_array = (F.size(outer) == 2) & (end == END) & elements.isNotNull()
    # The fallback's parse is referenced once (its value, if only the marker follows), so
    # it is not hoisted out of the branch and runs only where the variant parse failed.
    only = F.aggregate(
        _wrapped(items, "array<string>"),
        F.struct(F.lit(0).alias("n"), F.lit(None).cast("string").alias("v"), F.lit(None).cast("string").alias("end")),
        lambda acc, x: F.struct((acc["n"] + 1).alias("n"), F.when(acc["n"] == 0, x).otherwise(acc["v"]).alias("v"), x.alias("end")),
        lambda acc: F.when((acc["n"] == 2) & (acc["end"] == END), acc["v"]),
    )
    loose = F.transform(item_elements(only), element_quantity)
    return F.when(outer.isNotNull(), F.when(is_array, typed)).otherwise(loose)


def _quantities(items: Column) -> Column:
    return F.filter(item_quantities(items), lambda q: q.isNotNull())


def items_total(items: Column) -> Column:
    """Sum of the usable quantities of an item list; NULL when none is usable."""
    return F.aggregate(
        _quantities(items),
        F.lit(None).cast("double"),
        lambda acc, q: F.coalesce(acc, F.lit(0.0)) + q,
    )


def items_status(items: Column) -> Column:
    """Why an item list is or is not usable: null, not_array, empty, no_quantity or ok."""
    elements = item_quantities(items)
    return (
        F.when(items.isNull(), F.lit("null"))
        .when(elements.isNull(), F.lit("not_array"))
        .when(F.size(elements) == 0, F.lit("empty"))
        .when(F.size(_quantities(items)) == 0, F.lit("no_quantity"))
        .otherwise(F.lit("ok"))
    )
