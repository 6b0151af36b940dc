"""Who of this week's customers will skip the next one.

A logistic regression learns from every earlier customer week whether an order followed in
the next week. It sees only a customer's ordering history up to then: how often they order,
how recently, and for how long they have been known. The histories are a few small whole
numbers, so billions of customer weeks shrink to a table of distinct histories with counts
before the model is fitted.
"""

from __future__ import annotations

import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftlens.functions.time import instant_micros, week_start

HISTORY = ("orders", "orders_before", "active_weeks", "all_orders", "known_weeks")


def last_full_week(activity: DataFrame, share: float = 0.1) -> datetime.date | None:
    """The latest week with at least ``share`` of the busiest week's customers, so that a few
    stray dates never count as the present; None without any week."""
    weeks = activity.filter("week is not null").groupBy("week").agg(F.count(F.lit(1)).alias("n"))
    busiest = weeks.agg(F.max("n")).first()[0]
    return weeks.filter(F.col("n") >= share * (busiest or 0)).agg(F.max("week")).first()[0]


def orders_until(orders: DataFrame, week: datetime.date, time_col: str = "order_created_at") -> DataFrame:
    """Rows dated up to the end of the week that starts on ``week``."""
    return orders.filter(week_start(instant_micros(F.col(time_col))) <= F.lit(week))


def ordering_history(activity: DataFrame) -> DataFrame:
    """Every customer week with what was known of the customer at its end (``HISTORY``), and
    ``skips_next``: whether no order followed in the next week."""
    customer = Window.partitionBy("customer_id").orderBy("week")
    so_far = customer.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ordered_before = F.lag("week").over(customer) == F.date_sub("week", 7)
    return activity.filter("week is not null").select(
        "week", "customer_id",
        F.col("orders_by_week").alias("orders"),
        F.when(ordered_before, F.lag("orders_by_week").over(customer)).otherwise(0).alias("orders_before"),
        F.count(F.lit(1)).over(so_far).alias("active_weeks"),
        F.sum("orders_by_week").over(so_far).alias("all_orders"),
        (F.datediff("week", F.min("week").over(so_far)) / 7 + 1).cast("int").alias("known_weeks"),
        F.coalesce(F.lead("week").over(customer) != F.date_add("week", 7), F.lit(True)).alias("skips_next"),
    )


def _features() -> list[Column]:
    orders, before, active, total, known = map(F.col, HISTORY)
    # Orders without an id are not counted, so a history can hold none.
    return [
        F.log1p(orders), F.log1p(before), (before > 0).cast("double"),
        active / known, F.log(F.greatest(total, F.lit(1)) / known), F.log(known.cast("double")), (known == 1).cast("double"),
        F.when(known > 1, (active - 1) / (known - 1)).otherwise(0.0),
        F.log1p(total - orders) - F.log(known.cast("double")),
    ]


def fit_churn(history: DataFrame) -> Column:
    """The probability that a customer week's customer skips the next week, as an expression
    over the ``HISTORY`` columns, learned from ``history``.

    One made-up customer week of either outcome is added, so that a short or one-sided history
    still gives a model: without any rows every probability is one half.
    """
    prior = history.sparkSession.createDataFrame([(1, 0, 1, 1, 1, skips, 1) for skips in (True, False)],
                                                 ", ".join(f"{c} long" for c in HISTORY) + ", skips_next boolean, n long")
    counted = history.groupBy(*HISTORY, "skips_next").agg(F.count(F.lit(1)).alias("n")).unionByName(prior)
    names = [f"f{i}" for i in range(len(_features()))]
    rows = counted.select(F.col("skips_next").cast("double").alias("label"), F.col("n").cast("double").alias("weight"),
                          *[f.alias(name) for f, name in zip(_features(), names, strict=True)])
    learner = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=100)
    model = learner.fit(VectorAssembler(inputCols=names, outputCol="features").transform(rows))
    score = F.lit(float(model.intercept))
    for weight, feature in zip(model.coefficients, _features(), strict=True):
        score += F.lit(float(weight)) * feature
    return 1 / (1 + F.exp(-score))


def churn_risk(activity: DataFrame, week: datetime.date) -> DataFrame:
    """``customer_id`` and ``churn_risk`` for everyone who ordered in ``week``.

    ``activity`` should be a written table without orders after ``week``; it is read twice.
    """
    history = ordering_history(activity)
    risk = fit_churn(history.filter(F.col("week") < F.lit(week)))
    return history.filter(F.col("week") == F.lit(week)).select("customer_id", risk.alias("churn_risk"))
