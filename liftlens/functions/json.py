"""Strict JSON texts.

Spark's parsers stop after the first complete value, so text that follows it goes unseen. A
text is therefore parsed as the first element of an array whose second and last element is a
marker: text that closes the array early, or adds elements, leaves the marker out of place.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

END = "~end of text~"


def marked(text: Column) -> Column:
    """``text`` as the first of two elements of a JSON array, the second being ``END``."""
    return F.concat(F.lit("["), text, F.lit(f',"{END}"]'))
