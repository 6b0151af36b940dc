"""Text helpers: white-space stripping and strict numeric text checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number written as text: optional sign, digits with an optional fraction,
# or a bare fraction, with an optional exponent. No NaN, Infinity or hex forms.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# A whole number written as text.
INTEGER_TEXT = r"^[+-]?[0-9]+$"


# The white-space characters stripped from text: space, tab, LF, vertical tab, form feed
# and CR (the ASCII set of the regular-expression class \s).
WHITE_SPACE = " \t\n\u000b\f\r"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, CR, LF, and so on).

    A character-set trim on Spark's UTF-8 strings, with no regular expression and no
    conversion to Java strings, so it stays cheap on long text such as item lists.
    """
    return F.btrim(col, F.lit(WHITE_SPACE))


def is_decimal_text(col: Column) -> Column:
    """True when ``col`` (already stripped) is a plain decimal number."""
    return col.rlike(DECIMAL_TEXT)


def int_text(col: Column) -> Column:
    """Read text as an integer after stripping white space; NULL when it is not one."""
    s = strip_ws(col)
    return F.when(s.rlike(INTEGER_TEXT), s.try_cast("int"))
