"""Joins of whole texts with a table of chosen ids that leave all other texts where they are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlens.llm.common import stage
from liftlens.llm.components import join_skewed
from liftlens.llm.exact_dedup import bit_table, flag_hits, table_bits

MAX_BROADCAST_VALUES = 1_000_000


def join_chosen(rows: DataFrame, chosen: DataFrame, key: str, how: str = "inner", values: int | None = None,
                most: int = MAX_BROADCAST_VALUES) -> DataFrame:
    """``rows`` joined with ``chosen`` on ``key`` (``how``: inner or left_anti), without a
    shuffle of the rows that ``chosen`` does not name.

    ``chosen`` is read several times, so pass a written table. It is broadcast while it holds
    at most ``most`` values (``values``, by default its number of rows). Beyond that its keys
    are laid in a bit table of bounded size, and only the rows that hit it are shuffled and
    compared exactly.
    """
    n = chosen.count()
    if (n if values is None else values) <= most:
        other = chosen.withColumnRenamed(key, "_chosen")
        return rows.join(F.broadcast(other), F.col(key) == F.col("_chosen"), how).drop("_chosen")
    bits = table_bits(n)
    table = stage(bit_table(chosen.select(key), key, bits), "chosen-cells")
    flagged = flag_hits(rows, table, F.col(key), bits, "_hit")
    likely = join_skewed(flagged.filter("_hit").drop("_hit"), chosen, key, how)
    return flagged.filter("not _hit").drop("_hit").unionByName(likely) if how == "left_anti" else likely
