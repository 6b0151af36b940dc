"""Intervals for ratios of totals, by redrawing customers.

An arm's orders per customer belong together, so the uncertainty of a ratio such as the value
per order comes from which customers the arm happened to have. Each of many replicates gives
every customer a random number of copies, on average one, and computes the ratio again. The
copies depend only on the customer and the replicate, so a repeated task gives the same sums,
and all replicates are added up in one pass over the customers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlens.operators.metrics import customer_sums, order_level
from liftlens.operators.ttest import CONTROL, TARGET

SEGMENT = "customer_categorization"
REPLICATES = 1000
ROWS = 4096
#: Each ratio's total over the customers; all are divided by the number of orders.
RATIOS = {"value_per_order": "amount", "items_per_order": "items", "dear_share": "dear"}
TOTALS = [*RATIOS.values(), "orders"]
#: The chances of 0, 1, 2, ... copies or fewer, as 64-bit numbers.
_CHANCES = np.cumsum([math.exp(-1) / math.factorial(n) for n in range(18)])
_COPIES = np.minimum(_CHANCES * 2.0 ** 64, 2.0 ** 64 - 2048).astype("u8")


def copies(customers: np.ndarray, replicates: int) -> np.ndarray:
    """How often each customer (a 64-bit hash) is drawn in each replicate: Poisson numbers with
    mean 1, from a mix of both."""
    with np.errstate(over="ignore"):
        mixed = customers.astype("u8")[:, None] + np.arange(1, replicates + 1, dtype="u8") * np.uint64(0x9E3779B97F4A7C15)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    return np.searchsorted(_COPIES, mixed ^ (mixed >> np.uint64(31)), "right").astype("f8")


def customer_totals(enriched: DataFrame) -> DataFrame:
    """``TOTALS`` for every segment, arm and customer of the experiment."""
    sums = customer_sums(order_level(enriched.filter(F.col("is_target").isin(TARGET, CONTROL)), [SEGMENT]), [SEGMENT])
    total = lambda name: F.coalesce(F.when(F.col(f"{name}_wide"), F.col(f"{name}_double")).otherwise(F.col(name).cast("double")), F.lit(0.0))
    return sums.select(SEGMENT, "is_target", "customer_id", total("_a").alias("amount"), total("_i").alias("items"),
                       F.col("freq_high_price_range").cast("double").alias("dear"), F.col("freq").cast("double").alias("orders"))


def replicate_totals(customers: DataFrame, replicates: int = REPLICATES) -> DataFrame:
    """``TOTALS`` of every segment, arm and ``replicate``; number 0 takes each customer once and
    counts them in ``customers``. A task sends one row for each of these groups."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple, np.ndarray] = {}
        for batch in batches:
            groups = list(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True))
            values = np.stack([*[batch.column(c).to_numpy() for c in TOTALS], np.ones(batch.num_rows)], axis=1)
            hashes = batch.column("hash").to_numpy()
            members: dict[tuple, list[int]] = {}
            for row, group in enumerate(groups):
                members.setdefault(group, []).append(row)
            for group, own in members.items():
                total = sums.setdefault(group, np.zeros((replicates + 1, values.shape[1])))
                for start in range(0, len(own), ROWS):
                    rows = own[start:start + ROWS]
                    total[0] += values[rows].sum(axis=0)
                    total[1:] += copies(hashes[rows], replicates).T @ values[rows]
        for (segment, arm), total in sums.items():
            n = len(total)
            yield pa.RecordBatch.from_arrays([pa.array([segment] * n, pa.string()), pa.array([arm] * n, pa.string()), pa.array(range(n), pa.int32()),
                                              *map(pa.array, total.T.copy())], names=[SEGMENT, "is_target", "replicate", *TOTALS, "customers"])

    sent = customers.select(F.col(SEGMENT).cast("string"), "is_target", F.xxhash64("customer_id").alias("hash"), *TOTALS)
    schema = f"{SEGMENT} string, is_target string, replicate int, " + ", ".join(f"{c} double" for c in [*TOTALS, "customers"])
    made = sent.mapInArrow(run, schema)
    return made.groupBy(SEGMENT, "is_target", "replicate").agg(*[F.sum(c).alias(c) for c in [*TOTALS, "customers"]])


def order_ratio_intervals(customers: DataFrame, alpha: float = 0.05, least: int = 30, replicates: int = REPLICATES) -> DataFrame:
    """Ratios per order of both arms, their difference and its interval, for every segment.

    ``customers`` comes from ``customer_totals``. A ratio is null without orders; the bounds are
    null without a difference or with fewer than ``least`` customers in an arm. With 1000
    replicates a bound is off by about a fiftieth of the interval's width.
    """
    def ratio(arm: str, total: str):
        own = F.col("is_target") == arm
        return F.try_divide(F.sum(F.when(own, F.col(total))), F.sum(F.when(own, F.col("orders"))))

    size = lambda arm: F.coalesce(F.sum(F.when(F.col("is_target") == arm, F.col("customers"))), F.lit(0.0)).cast("long")
    drawn = replicate_totals(customers, replicates).groupBy(SEGMENT, "replicate").agg(
        size(TARGET).alias("n_target"), size(CONTROL).alias("n_control"),
        F.array(*[F.struct(F.lit(name).alias("ratio"), ratio(TARGET, total).alias("target"), ratio(CONTROL, total).alias("control"))
                  for name, total in RATIOS.items()]).alias("ratios"))
    rows = drawn.select(SEGMENT, "replicate", "n_target", "n_control", F.inline("ratios")).withColumn("difference", F.col("target") - F.col("control"))
    real = F.col("replicate") == 0
    whole = {new: F.max(F.when(real, F.col(old))).alias(new) for new, old in (
        ("n_target", "n_target"), ("n_control", "n_control"), ("ratio_target", "target"), ("ratio_control", "control"), ("difference", "difference"))}
    bounds = F.percentile(F.when(~real, F.col("difference")), F.array(F.lit(alpha / 2), F.lit(1 - alpha / 2)))
    found = rows.groupBy(SEGMENT, "ratio").agg(*whole.values(), bounds.alias("_bounds"))
    enough = (F.col("n_target") >= least) & (F.col("n_control") >= least) & F.col("difference").isNotNull()
    return found.select(SEGMENT, "ratio", *whole, F.when(enough, F.col("_bounds")[0]).alias("lower"), F.when(enough, F.col("_bounds")[1]).alias("upper"))
