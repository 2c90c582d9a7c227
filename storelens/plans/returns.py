"""Returns reports: refunds, returned units and return reasons.

Returns and return lines are taken one row per key.  Return lines are summed
per order line (or per return) before they meet the larger order-line table,
so each join carries pre-aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.columns import is_live, line_revenue
from storelens.functions.text import folded_text

CRITICAL = (350, 10)
SIGNIFICANT = (50, 5)


def high_value_returns(returns: DataFrame, return_lines: DataFrame,
                       critical: tuple[float, int] = CRITICAL,
                       significant: tuple[float, int] = SIGNIFICANT) -> DataFrame:
    """Returns with lines, refunded strictly above the mean refund, graded by impact.

    The mean covers every return with a refund, with or without lines.  It is
    compared exactly (refund x count > sum) through two scalar subqueries that
    Spark evaluates once, before the main plan.
    """
    stats = returns.filter(F.col("refund_amount").isNotNull())
    refund_sum = stats.agg(F.sum("refund_amount")).scalar()
    refund_count = stats.agg(F.count(F.lit(1))).scalar()
    units = return_lines.groupBy("return_id").agg(
        F.sum("quantity").cast("bigint").alias("total_items_returned")
    )
    above = returns.filter(
        F.col("refund_amount").isNotNull()
        & (F.col("refund_amount") * refund_count > refund_sum)
    ).select("return_id", "order_id", "refund_amount")
    rows = above.join(units, "return_id")
    (crit_refund, crit_units), (sig_refund, sig_units) = critical, significant
    impact = (
        F.when((F.col("refund_amount") > crit_refund)
               | (F.col("total_items_returned") >= crit_units), "Critical Loss")
        .when((F.col("refund_amount") > sig_refund)
              | (F.col("total_items_returned") >= sig_units), "Significant")
        .otherwise("Minor")
    )
    return rows.select(
        "return_id", "order_id", "total_items_returned", "refund_amount",
        impact.alias("impact_level"),
    ).orderBy(F.col("refund_amount").desc())


def refund_vs_returned_value(returns: DataFrame, return_lines: DataFrame,
                             lines: DataFrame) -> DataFrame:
    """Returns refunded more than the value of the goods sent back."""
    prices = lines.select("orderitem_id", "unit_price")
    valued = return_lines.join(prices, "orderitem_id", "left").groupBy("return_id").agg(
        F.coalesce(F.sum(line_revenue()), F.lit(0)).cast("decimal(38,2)").alias("returned_value")
    )
    refunded = returns.filter(F.col("refund_amount").isNotNull()).select(
        "return_id", "order_id", "refund_amount"
    )
    return refunded.join(valued, "return_id").filter(
        F.col("refund_amount") > F.col("returned_value")
    ).select(
        "return_id", "order_id", "refund_amount", "returned_value",
        (F.col("refund_amount") - F.col("returned_value")).cast("decimal(38,2)").alias("excess"),
    )


def returns_without_items(returns: DataFrame, raw_return_lines: DataFrame) -> DataFrame:
    """Return headers whose id appears in no return line."""
    return returns.join(raw_return_lines.select("return_id"), "return_id", "left_anti").select(
        "return_id", "order_id", "return_status", "refund_amount"
    )


def warehouse_return_volume(returns: DataFrame, return_lines: DataFrame,
                            warehouses: DataFrame) -> DataFrame:
    """Returns, refunded money and returned units per receiving warehouse."""
    units = return_lines.groupBy("return_id").agg(F.sum("quantity").alias("units"))
    per_return = returns.select("return_id", "warehouse_id", "return_status", "refund_amount") \
        .join(units, "return_id", "left")
    refunded = F.when(F.lower("return_status") == "refunded", F.col("refund_amount"))
    per_wh = per_return.groupBy("warehouse_id").agg(
        F.count(F.lit(1)).alias("returns"),
        F.coalesce(F.sum(refunded), F.lit(0)).cast("decimal(38,2)").alias("refunded"),
        F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"),
    )
    whs = warehouses.select("warehouse_id", "warehouse_name")
    return per_wh.join(whs, "warehouse_id").select(
        "warehouse_id", "warehouse_name", "returns", "refunded", "units"
    )


def return_reason_summary(return_lines: DataFrame) -> DataFrame:
    """Returned lines and units per normalised reason (NFC, trimmed, lower case).

    Lines are added up by reason as written first, so only distinct reasons are
    normalised in Python, and a very common one costs a row per task.
    """
    as_written = return_lines.groupBy("reason").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"))
    return as_written.groupBy(folded_text("reason").alias("reason_key")).agg(
        F.sum("lines").alias("lines"), F.sum("units").cast("bigint").alias("units"))


def _counted_lines(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    live = orders.filter(is_live()).select("order_id")
    prods = products.select("product_id", "product_name", "department_id")
    return lines.join(live, "order_id", "left_semi").join(prods, "product_id")


def _returned_units_per_line(return_lines: DataFrame) -> DataFrame:
    return return_lines.groupBy("orderitem_id").agg(F.sum("quantity").alias("returned"))


def _rate(sold: str, returned: str) -> F.Column:
    return F.when(F.col(sold) > 0, F.col(returned).cast("double") / F.col(sold).cast("double"))


def return_rate_by_product(orders: DataFrame, lines: DataFrame, return_lines: DataFrame,
                           products: DataFrame) -> DataFrame:
    """Units sold and returned per product, with the return rate."""
    counted = _counted_lines(orders, lines, products).join(
        _returned_units_per_line(return_lines), "orderitem_id", "left"
    )
    per_product = counted.groupBy("product_id").agg(
        F.sum("quantity").cast("bigint").alias("sold_units"),
        F.coalesce(F.sum("returned"), F.lit(0)).cast("bigint").alias("returned_units"),
    )
    names = products.select("product_id", "product_name")
    return per_product.join(names, "product_id").select(
        "product_id", "product_name", "sold_units", "returned_units",
        _rate("sold_units", "returned_units").alias("return_rate"),
    )


def return_rate_by_department(orders: DataFrame, lines: DataFrame, return_lines: DataFrame,
                              products: DataFrame, departments: DataFrame) -> DataFrame:
    """Units sold and returned per product department, with the return rate."""
    counted = _counted_lines(orders, lines, products).join(
        _returned_units_per_line(return_lines), "orderitem_id", "left"
    )
    per_dept = counted.groupBy("department_id").agg(
        F.sum("quantity").cast("bigint").alias("sold_units"),
        F.coalesce(F.sum("returned"), F.lit(0)).cast("bigint").alias("returned_units"),
    )
    depts = departments.select("department_id", "department_name")
    return per_dept.join(depts, "department_id").select(
        "department_name", "sold_units", "returned_units",
        _rate("sold_units", "returned_units").alias("return_rate"),
    )
