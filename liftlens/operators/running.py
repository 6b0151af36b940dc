"""Running totals over a sorted table without bringing a group into one task."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_totals_below(rows: DataFrame, group: str, order: str, columns: list[str],
                      written: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """``rows`` with ``<column>_below`` for each of ``columns``: its sum over the rows of the same
    ``group`` with a lower value of ``order``.

    Each pair of ``group`` and ``order`` must be unique and not null, and ``rows`` a written
    table, since range partitioning reads it twice. A group is cut into ranges of ``order``,
    one for each partition; sums within a range are added to those of the ranges before it.
    ``written`` writes a table and reads it back, so that all steps see the same ranges.
    """
    ranged = written(rows.repartitionByRange(group, order).withColumn("_range", F.spark_partition_id()), "ranges")
    own = Window.partitionBy(group, "_range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy(group, "_range").agg(*[F.sum(c).alias(c) for c in columns])
    totals = totals.select(F.col(group).alias("_group"), F.col("_range").alias("_other"), *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_{c}") for c in columns])
    joined = ranged.join(totals, (F.col(group) == F.col("_group")) & (F.col("_range") == F.col("_other")))
    return joined.select(*rows.columns, *[(F.coalesce(F.sum(c).over(own), F.lit(0)) + F.col(f"_{c}")).alias(f"{c}_below") for c in columns])
