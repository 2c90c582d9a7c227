"""Reports that plan ahead: who comes back, what sells together, how long stock lasts.

Sales here are lines of live orders.  Lines are totalled per order, per customer
and month, or per product and period before anything else meets them, so a very
large customer or a best-selling product costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.columns import calendar_days, is_live, line_revenue, sales_month
from storelens.plans.sales import live_order_totals, live_orders, one_per_order

MONEY_SUM = "decimal(38,2)"


def _or_zero(column: str, kind: str) -> Column:
    return F.coalesce(F.col(column), F.lit(0)).cast(kind).alias(column)


def order_journey(orders: DataFrame, lines: DataFrame, payments: DataFrame, current: DataFrame,
                  returns: DataFrame, return_lines: DataFrame) -> DataFrame:
    """Each order with its value, paid amount, shipments and returns.

    Every table is totalled per order before the joins, so several lines,
    payments, shipments or returns of one order never multiply each other.
    ``current`` holds each shipment's current version.
    """
    value = lines.groupBy("order_id").agg(F.sum(line_revenue()).alias("order_total"))
    paid = payments.where(F.lower("current_status") == "paid").select(
        "payment_id", "order_id", "amount").dropDuplicates(["payment_id"]).groupBy("order_id").agg(
        F.sum("amount").alias("paid_amount"))
    shipped = current.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("shipments"), F.count("delivered_at").alias("delivered_shipments"),
        F.max("delivered_at").alias("last_delivered_at"))
    units = return_lines.groupBy("return_id").agg(F.sum("quantity").alias("returned_units"))
    returned = returns.select("return_id", "order_id", F.when(
        F.lower("return_status") == "refunded", F.col("refund_amount")).alias("refund")).join(
        units, "return_id", "left").groupBy("order_id").agg(
        F.sum("returned_units").alias("returned_units"), F.sum("refund").alias("refunded_amount"))
    joined = one_per_order(orders, "customer_id", "created_at", "current_status")
    for part in (value, paid, shipped, returned):
        joined = joined.join(part, "order_id", "left")
    return joined.select(
        "order_id", "customer_id", "created_at", "current_status",
        _or_zero("order_total", MONEY_SUM), _or_zero("paid_amount", MONEY_SUM),
        _or_zero("shipments", "bigint"), _or_zero("delivered_shipments", "bigint"),
        "last_delivered_at", _or_zero("returned_units", "bigint"),
        _or_zero("refunded_amount", MONEY_SUM))


def cohort_retention(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per month of customers' first orders and months since: how many came back, and
    what they spent.

    A customer has at most one row per month when the first month is looked up,
    however many orders they placed.
    """
    per_month = live_order_totals(orders, lines).groupBy(
        "customer_id", F.trunc("created_at", "month").alias("month")).agg(
        F.sum("order_total").alias("revenue"))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    grouped = per_month.withColumn("cohort", first).groupBy(
        "cohort", F.months_between("month", "cohort").cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("revenue").alias("revenue"))
    # Every customer of a cohort is active in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort"))
    return grouped.withColumn("cohort_size", size).select(
        sales_month("cohort").alias("cohort_month"), "months_since", "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
        _or_zero("revenue", MONEY_SUM))


def bought_together(orders: DataFrame, lines: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """For each product the ``k`` others that share most orders with it, and their lift.

    Lines and orders may come with copies.  An order's products are brought together
    once, as a set.  Each pair of them is counted once, smaller id first, and summed
    before the shuffle; only the counts are mirrored.
    """
    held = lines.select("order_id", "product_id").join(
        products.select("product_id"), "product_id", "left_semi").repartition("order_id").join(
        orders.where(is_live()).select("order_id"), "order_id", "left_semi").groupBy("order_id").agg(
        F.collect_set("product_id").alias("products"))
    n_orders = held.agg(F.count(F.lit(1))).scalar()
    each = held.select("products", F.explode("products").alias("product_id"))
    holding = each.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    pairs = each.select("product_id", F.explode(F.filter(
        "products", lambda other: other > F.col("product_id"))).alias("other_product_id")).groupBy(
        "product_id", "other_product_id").agg(F.count(F.lit(1)).alias("orders_together"))
    both_ways = pairs.select(F.explode(F.array(
        F.struct("product_id", "other_product_id", "orders_together"),
        F.struct(F.col("other_product_id").alias("product_id"),
                 F.col("product_id").alias("other_product_id"), "orders_together"))).alias("p")).select("p.*")
    order = Window.partitionBy("product_id").orderBy(F.desc("orders_together"), "other_product_id")
    top = both_ways.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)
    others = holding.select(F.col("product_id").alias("other_product_id"), F.col("n").alias("other_n"))
    expected = F.col("n").cast("double") * F.col("other_n")
    return top.join(holding, "product_id").join(others, "other_product_id").select(
        "product_id", "position", "other_product_id", "orders_together",
        (F.col("orders_together").cast("double") * n_orders / expected).alias("lift"))


def _stock(inventory: DataFrame) -> DataFrame:
    """Per product: units on hand and the sum of reorder thresholds over all warehouses."""
    return inventory.dropDuplicates(["product_id", "warehouse_id"]).groupBy("product_id").agg(
        F.coalesce(F.sum("quantity_on_hand"), F.lit(0)).cast("bigint").alias("on_hand"),
        F.sum("reorder_threshold").cast("bigint").alias("current_threshold"))


def stock_cover(inventory: DataFrame, products: DataFrame, orders: DataFrame, lines: DataFrame,
                days: int = 90) -> DataFrame:
    """Days that each stocked product lasts at its rate of sale over the last ``days`` days.

    The last day is that of the newest order, cancelled ones included.
    """
    newest = orders.agg(F.max("created_at")).scalar()
    recent = live_orders(orders.where(calendar_days(newest, "created_at") < days))
    sold = lines.join(recent, "order_id", "left_semi").groupBy("product_id").agg(
        F.sum("quantity").alias("units_sold"))
    return products.select("product_id", "product_name").join(_stock(inventory), "product_id").join(
        sold, "product_id", "left").select(
        "product_id", "product_name", "on_hand", _or_zero("units_sold", "bigint")).withColumn(
        "cover_days", F.when(F.col("units_sold") > 0,
                             F.col("on_hand").cast("double") * days / F.col("units_sold")))


def demand_forecast(orders: DataFrame, lines: DataFrame, products: DataFrame, inventory: DataFrame,
                    days: int = 30, decay: float = 0.8, safety: float = 1.65) -> DataFrame:
    """Units that each product will sell in the next ``days`` days, and a reorder threshold.

    Time is cut into periods of ``days`` days back from the newest order.  The
    forecast is the mean of a product's periods since its first sale, each
    weighing ``decay`` times the next newer one; a period without sales counts as
    zero, and the oldest period only if it is whole.  ``suggested_threshold`` adds
    ``safety`` weighted standard deviations (1.65: short in one period of twenty).
    ``last_forecast`` is what the method would have said of the newest period,
    to be held against ``last_units``.  Products never sold are forecast at zero.
    """
    span = orders.agg(F.min("created_at").alias("first"), F.max("created_at").alias("newest"))
    newest = span.select("newest").scalar()
    periods = span.select(F.floor((calendar_days("newest", "first") + 1) / days)).scalar()
    age = F.floor(calendar_days(newest, "created_at") / days).cast("int")
    dated = live_orders(orders, "created_at").select("order_id", age.alias("age")).where(
        F.col("age") < F.greatest(periods, F.lit(1)))
    per_period = lines.select("order_id", "product_id", "quantity").join(dated, "order_id").groupBy(
        "product_id", "age").agg(F.sum("quantity").cast("double").alias("units"))
    weight = F.pow(F.lit(decay), F.col("age"))
    sums = per_period.groupBy("product_id").agg(
        F.max("age").alias("oldest"),
        F.sum(weight * F.col("units")).alias("weighted"),
        F.sum(weight * F.col("units") * F.col("units")).alias("squares"),
        F.sum(F.when(F.col("age") == 0, F.col("units"))).alias("last_units"))
    # Sum of the weights of all periods since the first sale, and of all but the newest.
    weights = (1 - F.pow(F.lit(decay), F.col("oldest") + 1)) / (1 - decay)
    earlier = (1 - F.pow(F.lit(decay), F.col("oldest"))) / (1 - decay)
    last = F.coalesce("last_units", F.lit(0.0))
    forecast = F.coalesce(F.col("weighted") / weights, F.lit(0.0))
    spread = F.sqrt(F.greatest(F.coalesce(F.col("squares") / weights, F.lit(0.0)) - forecast * forecast, F.lit(0.0)))
    return products.select("product_id", "product_name").join(sums, "product_id", "left").join(
        _stock(inventory), "product_id", "left").select(
        "product_id", "product_name", F.round(forecast, 4).alias("forecast_units"),
        F.ceil(F.round(forecast + safety * spread, 4)).alias("suggested_threshold"),
        "current_threshold", "on_hand", last.cast("bigint").alias("last_units"),
        F.when(F.col("oldest") > 0, F.round((F.col("weighted") - last) / decay / earlier, 4)).alias("last_forecast"))
