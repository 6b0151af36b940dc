"""Join helpers.

A side is broadcast only when Spark's size estimate of its optimised plan is under a
limit; otherwise the join stays a shuffle join, and adaptive execution may still turn it
into a broadcast at run time once the real size is known, or split a skewed key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int | None:
    """Catalyst's size estimate of ``df`` in bytes, or None when it is not available."""
    try:
        return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().toString())
    except Exception:
        return None


def broadcast_if_small(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only when its estimated size is at most ``max_bytes``."""
    size = estimated_bytes(df)
    if size is not None and size <= max_bytes:
        return F.broadcast(df)
    return df


def dealt_by_size(df: DataFrame, key: str, rows: int, part_rows: int = 50_000) -> DataFrame:
    """``df``, which has about ``rows`` rows, dealt out by ``key`` to a partition for every
    ``part_rows`` of them, so that tasks which group it become more and not larger as it grows.

    Where no more of these are needed than tasks run at once, it is left to Spark to deal it out.
    """
    parts = -(-rows // part_rows)
    return df.repartition(parts, key) if parts > df.sparkSession.sparkContext.defaultParallelism else df


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner",
                   broadcast_right: bool = False) -> DataFrame:
    """Join on ``keys`` treating NULL keys as equal, keeping one copy of each key column.

    ``broadcast_right`` is for a right side with a known small bound on its rows (one row
    per group of a few groups): every task then joins locally, so a key holding most of
    the left side is never gathered into one task.
    """
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    if broadcast_right:
        r = F.broadcast(r)
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])
