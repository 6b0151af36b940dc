"""Order instants and calendar weeks.

Order times arrive as ISO-8601 text: ``2025-03-14T19:22:05.123Z``, with an optional
fraction and an optional zone (``Z`` or ``+hh:mm``/``-hh:mm``). Text without a zone is UTC.
Anything else (hand-typed dates, NULL) has no instant and ranks below every instant.

All expressions are independent of the session time zone: the week is computed from
epoch arithmetic, so a cluster configured for another zone still buckets weeks in UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time with seconds, optional fraction and optional zone.
ISO_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$"
ZONE_SUFFIX = r"(Z|[+-][0-9]{2}:[0-9]{2})$"

MICROS_PER_DAY = 86_400_000_000


def instant_ts(text: Column) -> Column:
    """Parse ISO-8601 order time text to a timestamp; NULL when it gives no instant."""
    zoned = F.when(text.rlike(ZONE_SUFFIX), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_INSTANT), zoned.try_cast("timestamp"))


def instant_micros(text: Column) -> Column:
    """Microseconds since the epoch of an order time text, NULL without an instant."""
    return F.unix_micros(instant_ts(text))


def week_start(micros: Column) -> Column:
    """Date of the Monday (UTC) that starts the week holding ``micros``."""
    days = F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int")
    # Day 0 of the epoch (1970-01-01) is a Thursday, so Monday is (days + 3) mod 7 == 0.
    return F.date_from_unix_date(days - F.pmod(days + F.lit(3), F.lit(7)))


def weeks_between(later: Column, earlier: Column) -> Column:
    """Days between two dates divided by 7, as a double; NULL if either is NULL."""
    return F.datediff(later, earlier).cast("double") / F.lit(7.0)
