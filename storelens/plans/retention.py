"""How likely customers are to order again."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions.columns import is_live, line_revenue

DAY = 86_400
PAST_PERIODS = 4  # periods before the scored time that the model learns from
FEATURES = ["since_last", "orders", "recent_orders", "tenure", "lateness", "spend"]


def _time(at: datetime) -> Column:
    return F.lit(at.isoformat(sep=" ")).cast("timestamp_ntz")


def history(orders: DataFrame, at: datetime, days: int) -> DataFrame:
    """Each customer's ordering habits as known at the time ``at``.

    ``orders`` holds one row per live order: customer_id, created_at and value.
    Days and counts enter as logarithms, so that a few very busy accounts don't
    decide the model.
    """
    def days_before(c: Column) -> Column:
        return (_time(at) - c).cast("interval second").cast("decimal(20,6)").cast("double") / DAY

    recent = F.col("created_at") >= _time(at - timedelta(days=days))
    habits = orders.where(F.col("created_at") < _time(at)).groupBy("customer_id").agg(
        days_before(F.max("created_at")).alias("last"), days_before(F.min("created_at")).alias("first"),
        F.count(F.lit(1)).alias("n"), F.count_if(recent).alias("n_recent"), F.sum("value").alias("value"))
    usual_gap = F.col("first") / F.col("n")
    return habits.select(
        "customer_id", F.log1p("last").alias("since_last"), F.log1p("n").alias("orders"),
        F.log1p("n_recent").alias("recent_orders"), F.log1p("first").alias("tenure"),
        F.log1p(F.col("last") / (usual_gap + 1)).alias("lateness"),
        F.log1p(F.greatest(F.coalesce("value", F.lit(0)).cast("double"), F.lit(0.0))).alias("spend"))


def reorder_scores(orders: DataFrame, lines: DataFrame, as_of: datetime, days: int) -> DataFrame:
    """(``customer_id``, ``score``): the estimated probability of a live order in the
    ``days`` from ``as_of`` on, for every customer with a live order before.

    A logistic regression learns from earlier periods of the same length: what was
    known when each began, and who ordered in it.  Nothing from ``as_of`` on is
    read.  Where no earlier period shows both outcomes, the share of customers who
    ordered in them, counted with one of each outcome more, is everyone's score.
    """
    live = orders.where(is_live() & F.col("customer_id").isNotNull() & (F.col("created_at") < _time(as_of))) \
        .select("order_id", "customer_id", "created_at").dropDuplicates(["order_id"])
    values = lines.groupBy("order_id").agg(F.sum(line_revenue()).alias("value"))
    live = live.join(values, "order_id", "left").select("customer_id", "created_at", "value")

    def period(start: datetime) -> DataFrame:
        came = live.where((F.col("created_at") >= _time(start))
                          & (F.col("created_at") < _time(start + timedelta(days=days))))
        return history(live, start, days).join(
            came.select("customer_id").distinct().withColumn("came", F.lit(1.0)), "customer_id", "left") \
            .fillna(0.0, ["came"])

    past = reduce(DataFrame.unionByName, [
        period(as_of - timedelta(days=days * k)) for k in range(1, PAST_PERIODS + 1)])
    past = past.select(*FEATURES, "came").checkpoint()
    seen, came = past.agg(F.count(F.lit(1)), F.coalesce(F.sum("came"), F.lit(0.0))).first()
    now = history(live, as_of, days)
    if not 0 < came < seen:
        return now.select("customer_id", F.lit((came + 1) / (seen + 2)).alias("score"))
    fitted = LogisticRegression(labelCol="came", regParam=0.001).fit(
        VectorAssembler(inputCols=FEATURES, outputCol="features").transform(past))
    weighed = reduce(Column.__add__, [F.col(c) * float(w) for c, w in zip(FEATURES, fitted.coefficients)])
    return now.select("customer_id", (1 / (1 + F.exp(-(weighed + float(fitted.intercept))))).alias("score"))
