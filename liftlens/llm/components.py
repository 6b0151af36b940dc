"""Connected components of a graph whose edges never leave the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlens.llm.common import stage


def join_skewed(left: DataFrame, right: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join on ``key`` so that a value with very many rows on the left can be split.

    The hash beside the key makes Spark deal both sides out for this join, whatever their
    earlier partitioning; adaptive execution can only split partitions dealt that way.
    """
    other = right.withColumnRenamed(key, "_key")
    same = (F.col(key) == F.col("_key")) & (F.xxhash64(key) == F.xxhash64("_key"))
    return left.join(other, same, how).drop("_key")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of ``edges``
    (columns ``a`` and ``b``) that is not itself the smallest.

    Each round links the neighbours of every node to the smallest of them, first the larger
    and then the smaller ones, until only stars are left: about log(n) rounds. Nodes with
    many edges are pre-aggregated before each shuffle. Null ends are ignored.
    """
    now = stage(_ordered(edges), "edges")
    before = None
    while True:
        size = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if size == before or not size[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = size
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = _ordered(join_skewed(both.filter("b > a"), least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = join_skewed(larger, least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        now = stage(_ordered(smaller), "edges")


def _ordered(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger to the smaller end."""
    return edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
