"""Order cleaning: keep the latest version of each order.

The order log repeats an order for each of its versions. Cleaning drops rows without a
customer first, so a newer version that lost its customer never hides an older one that
has one, and then keeps the row with the latest order instant per ``order_id``; all NULL
order ids form one group.

Latest-per-key is an aggregation, not a window: ``max`` over a struct whose first field
is the instant picks the winner, and Spark combines partial maxima on the map side before
the shuffle. A hot key (say, the NULL order id holding a third of all rows) therefore
reaches the reducer as one row per map task instead of as a third of the data in one
sort. Ties on the instant are broken by the remaining columns in a fixed order (greatest
wins, NULL lowest; item lists after the narrow columns), so the kept row never depends on row order or partitioning, and the
job is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlens.functions.time import instant_micros
from liftlens.sources.schemas import CLEAN_ORDER_COLUMNS

RANK = "_rank"

# Versions of one instant are ranked by these columns in turn, then by any others. A job that
# selects only the first few still keeps the version that the full cleaning keeps.
TIE_BREAK = ("customer_id", "order_created_at", "merchant_id", "order_total_amount", "items")


def version_rank_struct(df: DataFrame, key: str, time_col: str):
    """Struct ordering the versions of one key: by instant, then by every other column.

    Structs compare field by field with NULL lowest, so ``max`` of this struct is the row
    with the latest instant, ties going to the greatest values of ``TIE_BREAK`` and then of
    the other columns in column order.
    """
    cols = sorted(df.columns, key=lambda c: TIE_BREAK.index(c) if c in TIE_BREAK else len(TIE_BREAK))
    return F.struct(
        instant_micros(F.col(time_col)).alias(RANK),
        *[F.col(c) for c in cols if c != key],
    )


def latest_per_key(df: DataFrame, key: str = "order_id", time_col: str = "order_created_at",
                   largest: tuple[str, ...] = ()) -> DataFrame:
    """One row per ``key`` (NULL keys one group): the row with the latest instant.

    NULL and unparsable times rank below every instant. Columns and their order are kept.
    Columns named in ``largest`` take no part in the choice: they are returned last, each with
    its largest value over all rows of the key.
    """
    cols = [c for c in df.columns if c not in largest]
    won = df.groupBy(key).agg(F.max(version_rank_struct(df.select(*cols), key, time_col)).alias("_w"), *[F.max(c).alias(c) for c in largest])
    return won.select(F.col(key), *[F.col(f"_w.{c}").alias(c) for c in cols if c != key], *largest).select(*cols, *largest)


def superseded_versions(df: DataFrame, key: str = "order_id", time_col: str = "order_created_at") -> DataFrame:
    """Every row except the one kept per ``key`` by :func:`latest_per_key`.

    Older versions are returned, and so are extra copies of the kept row when it is
    repeated. Identical rows are first counted (a partial aggregation, safe under skew),
    joined to the winner of their key, and re-emitted as many times as they are not kept.
    """
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    winners = latest_per_key(df, key, time_col).select(
        F.col(key).alias("_k"), F.xxhash64(*[F.col(c) for c in cols]).alias("_wh"),
        F.struct(*[F.col(c) for c in cols]).alias("_wrow"),
    )
    joined = counted.join(winners, counted[key].eqNullSafe(winners["_k"]), "left")
    is_kept = F.coalesce(
        (F.xxhash64(*[F.col(c) for c in cols]) == F.col("_wh"))
        & F.struct(*[F.col(c) for c in cols]).eqNullSafe(F.col("_wrow")),
        F.lit(False),
    )
    extra = F.col("_copies") - F.when(is_kept, F.lit(1)).otherwise(F.lit(0))
    return (
        joined.withColumn("_n", extra)
        .filter(F.col("_n") > 0)
        .withColumn("_i", F.explode(F.sequence(F.lit(1), F.col("_n").cast("int"))))
        .select(*cols)
    )


def drop_missing(df: DataFrame, col: str = "customer_id") -> DataFrame:
    """Rows whose required ``col`` is present."""
    return df.filter(F.col(col).isNotNull())


# What jobs on order activity need (weeks, customers and order counts), those that also place
# orders at a restaurant, and those that also add up amounts. None reads the item lists.
ACTIVITY_COLUMNS = (*TIE_BREAK[:2], "order_id")
MERCHANT_COLUMNS = (*TIE_BREAK[:3], "order_id")
AMOUNT_COLUMNS = (*TIE_BREAK[:4], "order_id")


def clean_orders(
    order_log: DataFrame,
    extra_columns: tuple[str, ...] = (),
    key: str = "order_id",
    customer_col: str = "customer_id",
    columns: tuple[str, ...] | None = None,
) -> DataFrame:
    """Latest version of each order after dropping rows without a customer.

    Returns the six readout columns, plus any ``extra_columns`` carried along whole. A job
    that needs fewer columns passes ``columns`` (for example :data:`ACTIVITY_COLUMNS`):
    the projection then reaches the Parquet scan, and wide text such as the item lists is
    never read or shuffled. Versions tied on the instant go to the greatest columns in the
    order of :data:`TIE_BREAK`.
    """
    base = list(columns) if columns is not None else CLEAN_ORDER_COLUMNS
    cols = base + [c for c in extra_columns if c not in base]
    return latest_per_key(drop_missing(order_log, customer_col).select(*cols), key=key)


def repeated_rows(df: DataFrame) -> DataFrame:
    """Distinct rows that occur more than once, with ``copies``; NULLs compare equal."""
    return (
        df.groupBy(*df.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def order_quarantine(order_log: DataFrame) -> DataFrame:
    """Raw order rows the readout cannot place, with the first failing check."""
    reason = (
        F.when(F.col("customer_id").isNull(), F.lit("missing_customer"))
        .when(F.col("order_id").isNull(), F.lit("missing_order_id"))
        .when(instant_micros(F.col("order_created_at")).isNull(), F.lit("bad_timestamp"))
    )
    return order_log.withColumn("reason", reason).filter(F.col("reason").isNotNull())
