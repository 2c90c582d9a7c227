"""Customer account hygiene and marketing segments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions.columns import calendar_days, full_name
from storelens.functions.text import trimmed_lower
from storelens.operators.components import connected_components


def email_groups(customers: DataFrame) -> DataFrame:
    """Customers sharing an email once case and surrounding spaces are ignored.

    ``customers`` holds one row per customer_id.  Group sizes come from a
    partial-aggregated count joined back, so a very common address costs one
    partial row per task.
    """
    keyed = customers.select(trimmed_lower("email").alias("email_key"), "customer_id").filter(
        F.col("email_key").isNotNull())
    sizes = keyed.groupBy("email_key").agg(F.count(F.lit(1)).alias("group_size")).filter(
        F.col("group_size") >= 2)
    return keyed.join(sizes, "email_key").select("email_key", "customer_id", "group_size")


def merge_accounts(customers: DataFrame) -> DataFrame:
    """(``customer_id``, ``account_id``, ``group_size``): customers who share an email or
    a telephone, directly or through others, get the smallest id among them.

    ``customers`` holds one row per customer_id.  Each contact links its
    customers to the first of them, so a contact that very many share gives one
    link each, not one per pair.
    """
    contacts = customers.select("customer_id", F.explode(F.array(*[
        F.struct(F.lit(c).alias("kind"), trimmed_lower(c).alias("contact"))
        for c in ("email", "telephone")])).alias("c")).select("customer_id", "c.*").where("contact <> ''")
    first = contacts.groupBy("kind", "contact").agg(F.min("customer_id").alias("first"))
    links = contacts.join(first, ["kind", "contact"]).where("customer_id <> first")
    groups = connected_components(links, "customer_id", "first")
    merged = customers.select("customer_id").join(
        groups, F.col("customer_id") == F.col("node"), "left").select(
        "customer_id", F.coalesce("component", "customer_id").alias("account_id"))
    sizes = merged.groupBy("account_id").agg(F.count(F.lit(1)).alias("group_size"))
    return merged.join(sizes, "account_id").select("customer_id", "account_id", "group_size")


# Score bounds for customer segments: days since the last order (5 points at
# or under the first bound, 1 point over the last), live orders (a point for
# reaching each bound) and spend as a multiple of the mean customer's spend
# (a point for reaching each multiple, given as numerator / denominator).
RECENCY_DAYS = (30, 90, 180, 365)
FREQUENCY_ORDERS = (2, 3, 5, 10)
MONETARY_MULTIPLES = ((1, 2), (1, 1), (2, 1), (4, 1))


def _holding(conditions: list[Column]) -> Column:
    """How many of ``conditions`` hold."""
    count = F.lit(0)
    for condition in conditions:
        count = count + F.when(condition, 1).otherwise(0)
    return count


def rfm_segments(per_order: DataFrame, customers: DataFrame,
                 recency_days: tuple[int, ...] = RECENCY_DAYS,
                 frequency_orders: tuple[int, ...] = FREQUENCY_ORDERS,
                 monetary_multiples: tuple[tuple[int, int], ...] = MONETARY_MULTIPLES) -> DataFrame:
    """Recency, frequency and spend of each customer, graded into segments.

    ``per_order`` holds one row per live order that has lines, with
    customer_id, created_at and order_total.  Orders of unknown customers drop
    out.  Recency counts calendar days from the last order to the newest
    order of any reported customer; spend is compared with the mean spend of
    the reported customers in exact decimal arithmetic (spend x customers
    against multiple x total).  The newest time, the total and the customer
    count are scalar subqueries over the same per-customer rows, so the
    order and line scans and their shuffles run once and are reused.
    """
    per_customer = per_order.groupBy("customer_id").agg(
        F.max("created_at").alias("last_order_at"),
        F.count(F.lit(1)).alias("order_count"),
        F.sum("order_total").cast("decimal(38,2)").alias("total_spending"),
    ).join(customers.select("customer_id", full_name().alias("customer_name")), "customer_id")
    spend = F.coalesce(F.col("total_spending"), F.lit(0).cast("decimal(38,2)"))
    newest = per_customer.agg(F.max("last_order_at")).scalar()
    total = per_customer.agg(F.sum(spend)).scalar()
    count = per_customer.agg(F.count(F.lit(1))).scalar()
    days = calendar_days(newest, "last_order_at")
    scored = per_customer.select(
        "customer_id", "customer_name", "last_order_at", days.alias("recency_days"),
        "order_count", "total_spending",
        (len(recency_days) + 1 - _holding([days > b for b in recency_days]))
        .alias("recency_score"),
        (1 + _holding([F.col("order_count") >= b for b in frequency_orders]))
        .alias("frequency_score"),
        (1 + _holding([spend * count * F.lit(den) >= total * F.lit(num)
                       for num, den in monetary_multiples])).alias("monetary_score"),
    )
    r, f, m = F.col("recency_score"), F.col("frequency_score"), F.col("monetary_score")
    segment = (F.when((r >= 4) & (f >= 4) & (m >= 4), "champion")
               .when(f >= 4, "loyal")
               .when((f == 1) & (r >= 4), "new")
               .when((r <= 2) & (f >= 3), "at_risk")
               .when(r == 1, "lost")
               .otherwise("regular"))
    return scored.select("*", segment.alias("segment"))
