"""Positions in a sorted table, counted without bringing a group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftlens.llm.common import stage


def number_rows(rows: DataFrame, group: str, *order: Column) -> DataFrame:
    """``rows`` with ``position`` (from 0 within its ``group``, in ``order``) and ``group_size``.

    The table is sorted over all tasks by range partitioning, so a group of any size is
    spread out; only the row counts of each task's runs are added up. ``rows`` should be a
    written table, since range partitioning reads it twice, and ``group`` must not be null.
    Rows that are equal in ``order`` get neighbouring positions in no fixed order.
    """
    keys = (F.col(group).asc(), *order)
    placed = stage(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_at", F.monotonically_increasing_id()), "sorted")
    placed = placed.withColumn("_part", F.shiftright("_at", 33))
    runs = placed.groupBy(group, "_part").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    whole = Window.partitionBy(group)
    earlier = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")
    runs = stage(runs.select(group, "_part", offset.alias("_offset"), F.sum("_n").over(whole).alias("group_size")), "runs")
    numbered = placed.join(runs, [group, "_part"]).withColumn("position", F.col("_at") + F.col("_offset"))
    return numbered.select(*rows.columns, "position", "group_size")
