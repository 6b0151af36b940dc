"""Column expressions shared by the operators.

Everything here builds ``pyspark.sql.Column`` values from built-in functions, so the
expressions stay inside whole-stage code generation and never call back into Python.
"""

from liftlens.functions.text import strip_ws, is_decimal_text, int_text
from liftlens.functions.time import instant_micros, instant_ts, week_start, weeks_between
from liftlens.functions.items import (
    element_quantity,
    item_elements,
    item_quantities,
    items_total,
    items_status,
)
from liftlens.functions.stats import (
    half_up,
    student_t_two_sided_p,
    pooled_t_columns,
)

__all__ = [
    "strip_ws",
    "is_decimal_text",
    "int_text",
    "instant_micros",
    "instant_ts",
    "week_start",
    "weeks_between",
    "element_quantity",
    "item_elements",
    "item_quantities",
    "items_total",
    "items_status",
    "half_up",
    "student_t_two_sided_p",
    "pooled_t_columns",
]
