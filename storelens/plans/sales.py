"""Sales reports: revenue by department, month, team, seller, region and customer.

Revenue is always the sum of quantity x unit price over order lines; a line
with no price adds nothing.  "Live" orders are those not Cancelled, compared
ignoring letter case.

Plan shape shared by the reports: re-sent copies of lines and orders are
dropped map-side before their shuffle, lines are totalled per order (again
partially before the shuffle) and only then meet the orders, so the join
carries one row per order.  Spark broadcasts a dimension
table when it measures small.  Aggregates are partial before each shuffle, so a hot key (the
web shop's seller account, the business customer, the best-selling cable)
costs one partial row per task rather than all of its lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions.columns import (
    full_name,
    is_cancelled,
    is_live,
    line_revenue,
    mean_half_up,
    sales_month,
    sum_or_zero,
)
from storelens.operators.distinct import approx_distinct
from storelens.operators.ranking import rank_desc

ORDER_COLS = ["order_id", "customer_id", "created_at", "employee_id"]


def one_per_order(orders: DataFrame, *columns: str) -> DataFrame:
    """One row per order id with ``columns``; re-sent order rows are exact copies.

    Projecting first keeps the scan narrow and, when the columns are
    fixed-width, lets the collapse run as a hash aggregate.
    """
    return orders.select("order_id", *columns).dropDuplicates(["order_id"])


def live_orders(orders: DataFrame, *columns: str) -> DataFrame:
    """Live orders (status not Cancelled), one row per order id."""
    return one_per_order(orders.filter(is_live()), *columns)


def order_line_totals(lines: DataFrame) -> DataFrame:
    """Per order: line count, units and value of its lines.

    ``lines`` must hold one row per order line.  order_total is null only
    when every price of the order is null.
    """
    return lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum(line_revenue()).cast("decimal(38,2)").alias("order_total"),
    )


def order_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per order that has lines, whatever its status, with its totals."""
    totals = order_line_totals(lines)
    return one_per_order(
        orders, "customer_id", "created_at", "current_status"
    ).join(totals, "order_id").select(
        "order_id", "customer_id", "created_at", "current_status",
        "line_count", "units", "order_total",
    )


def live_order_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Live orders that have lines, with their totals (one row per order)."""
    live = live_orders(orders, *ORDER_COLS[1:])
    return live.join(order_line_totals(lines), "order_id")


def live_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines of live orders, carrying the order's customer, seller and time."""
    live = live_orders(orders, *ORDER_COLS[1:])
    return lines.join(live, "order_id")


def monthly_performance(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Live orders, revenue, distinct customers and mean order value per month.

    Lines are totalled per order first, so the monthly order count is a plain
    count of one row per order and only the customer count is distinct.
    """
    per_order = live_order_totals(orders, lines)
    monthly = per_order.groupBy(sales_month().alias("sales_month")).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("order_total").cast("decimal(38,2)").alias("monthly_revenue"),
        F.count_distinct("customer_id").alias("unique_customers_served"),
    )
    return monthly.select(
        "sales_month", "total_orders", "monthly_revenue", "unique_customers_served",
        mean_half_up(F.col("monthly_revenue"), F.col("total_orders"), 6).alias("avg_order_value"),
    ).orderBy(F.col("sales_month").desc())


def monthly_unique_customers_approx(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Monthly live orders with an estimate of distinct customers.

    The estimate keeps a fixed-size sketch per month on each task instead of
    shuffling every (month, customer) pair, which is what makes it cheap for
    very large order volumes; months with few customers are counted exactly.
    """
    return live_order_totals(orders, lines).groupBy(sales_month().alias("sales_month")).agg(
        F.count(F.lit(1)).alias("total_orders"),
        approx_distinct("customer_id").alias("unique_customers_approx"))


def _line_departments(lines: DataFrame, products: DataFrame, departments: DataFrame) -> DataFrame:
    prods = products.select("product_id", "product_name", "department_id")
    depts = departments.select("department_id", "department_name")
    return lines.join(prods, "product_id").join(depts, "department_id")


def _department_measures(lines: DataFrame, products: DataFrame,
                         departments: DataFrame) -> DataFrame:
    """Lines, units, revenue and mean line price per department_id.

    Lines are first aggregated per product (partial aggregation absorbs a
    hot product before the shuffle), then per-product rows are mapped to their
    department; the product table is joined only once per product, not per line.
    """
    per_product = lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("quantity").alias("units"),
        F.sum(line_revenue()).alias("revenue"),
        F.sum("unit_price").alias("price_sum"),
        F.count("unit_price").alias("priced_lines"),
    )
    prods = products.select("product_id", "department_id")
    return per_product.join(prods, "product_id").groupBy("department_id").agg(
        F.sum("n_lines").alias("n_lines"),
        F.sum("units").alias("units"),
        F.sum("revenue").alias("revenue"),
        F.sum("price_sum").alias("price_sum"),
        F.sum("priced_lines").alias("priced_lines"),
    )


def department_sales(departments: DataFrame, products: DataFrame, lines: DataFrame,
                     orders: DataFrame | None = None, exclude_cancelled: bool = False) -> DataFrame:
    """Lines, units, revenue and mean line price per department; every department.

    By default lines of every order count, cancelled ones included.  With
    ``exclude_cancelled`` only lines whose order is a known, live order count;
    departments without such lines still appear, with zeros.
    """
    if exclude_cancelled:
        if orders is None:
            raise ValueError("orders are needed to exclude cancelled orders")
        live = orders.filter(is_live()).select("order_id")
        lines = lines.join(live, "order_id", "left_semi")
    measures = _department_measures(lines, products, departments)
    depts = departments.select("department_id", "department_name")
    # One row per department on each side; adaptive execution sees the
    # measured size of the aggregate and broadcasts it at run time.
    joined = depts.join(measures, "department_id", "left")
    # Departments whose names differ only in letter case form one row.
    grouped = joined.groupBy(F.lower("department_name").alias("_name")).agg(
        F.min("department_name").alias("department_name"),
        F.sum("n_lines").alias("n_lines"),
        F.sum("units").alias("units"),
        F.sum("revenue").alias("revenue"),
        F.sum("price_sum").alias("price_sum"),
        F.sum("priced_lines").alias("priced_lines"),
    )
    return grouped.select(
        "department_name",
        F.coalesce(F.col("n_lines"), F.lit(0)).cast("bigint").alias("total_items_sold"),
        F.coalesce(F.col("units"), F.lit(0)).cast("bigint").alias("total_quantity"),
        F.coalesce(F.col("revenue"), F.lit(0)).cast("decimal(38,2)").alias("total_revenue"),
        F.coalesce(mean_half_up(F.col("price_sum"), F.col("priced_lines"), 2), F.lit(0))
        .cast("decimal(38,2)").alias("avg_item_price"),
    )


def _seller_lines(orders: DataFrame, lines: DataFrame, employees: DataFrame,
                  teams: DataFrame) -> DataFrame:
    """Per live order with lines: its totals, seller and the seller's team."""
    emps = employees.select("employee_id", "first_name", "last_name", "team_id",
                                       F.col("postal_code").alias("employee_postal_code"))
    tms = teams.select("team_id", "team_name", "team_type")
    return live_order_totals(orders, lines).join(emps, "employee_id").join(tms, "team_id")


def team_leaderboard(orders: DataFrame, lines: DataFrame, employees: DataFrame,
                     teams: DataFrame, team_type: str = "Sales") -> DataFrame:
    """Live orders and revenue per team of ``team_type``, highest revenue first."""
    per_order = _seller_lines(orders, lines, employees, teams).filter(
        F.lower("team_type") == team_type.lower()
    )
    grouped = per_order.groupBy(F.lower("team_name").alias("_team")).agg(
        F.min("team_name").alias("team_name"),
        # One row per order, and an order has one seller: a plain count.
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("order_total").cast("decimal(38,2)").alias("total_revenue"),
    )
    return grouped.select("team_name", "total_orders", "total_revenue").orderBy(
        F.col("total_revenue").desc_nulls_last()
    )


def team_monthly_revenue(orders: DataFrame, lines: DataFrame, employees: DataFrame,
                         teams: DataFrame, team_type: str = "Sales") -> DataFrame:
    """Live orders and revenue per team of ``team_type`` and calendar month."""
    per_order = _seller_lines(orders, lines, employees, teams).filter(
        F.lower("team_type") == team_type.lower()
    )
    grouped = per_order.groupBy(
        F.lower("team_name").alias("_team"), sales_month().alias("sales_month")
    ).agg(
        F.min("team_name").alias("team_name"),
        # One row per order, and an order has one seller: a plain count.
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("order_total").cast("decimal(38,2)").alias("total_revenue"),
    )
    return grouped.select("team_name", "sales_month", "total_orders", "total_revenue")


def employee_ranking(orders: DataFrame, lines: DataFrame, employees: DataFrame,
                     teams: DataFrame) -> DataFrame:
    """Live revenue per seller (team and full name), ranked overall and in the team.

    Sellers of any team type count; namesakes within one team form one row.
    Neither the company-wide rank nor a very large team runs in one task (see
    ``rank_desc``).
    """
    per_order = _seller_lines(orders, lines, employees, teams)
    per_seller = per_order.groupBy(
        "team_name", full_name().alias("employee_name")
    ).agg(F.sum("order_total").cast("decimal(38,2)").alias("total_revenue"))
    ranked = rank_desc(rank_desc(per_seller, "total_revenue", alias="overall_rank"),
                       "total_revenue", by=["team_name"], alias="team_rank")
    return ranked.select(
        "overall_rank", "team_name", "employee_name", "total_revenue", "team_rank"
    ).orderBy("overall_rank")


def _regional_lines(orders: DataFrame, lines: DataFrame, employees: DataFrame,
                    locations: DataFrame, products: DataFrame,
                    departments: DataFrame) -> DataFrame:
    """Live lines with the seller's postal code and state and the department."""
    live = live_orders(orders, "employee_id")
    emps = employees.select("employee_id", "postal_code")
    locs = locations.select("postal_code", "state")
    regional_orders = live.join(emps, "employee_id").join(locs, "postal_code")
    dept_lines = _line_departments(lines.select("order_id", "product_id", "quantity",
                                                "unit_price"), products, departments)
    return dept_lines.join(regional_orders, "order_id")


def regional_department_revenue(orders: DataFrame, lines: DataFrame, employees: DataFrame,
                                locations: DataFrame, products: DataFrame,
                                departments: DataFrame) -> DataFrame:
    """Live revenue by the selling employee's postal code and product department."""
    rows = _regional_lines(orders, lines, employees, locations, products, departments)
    return rows.groupBy("postal_code", "department_name").agg(
        F.sum(line_revenue()).cast("decimal(38,2)").alias("regional_revenue")
    ).orderBy(F.col("regional_revenue").desc_nulls_last())


def state_revenue(orders: DataFrame, lines: DataFrame, employees: DataFrame,
                  locations: DataFrame, products: DataFrame, departments: DataFrame) -> DataFrame:
    """Live revenue and orders per federal state of the selling employee."""
    rows = _regional_lines(orders, lines, employees, locations, products, departments)
    return rows.groupBy("state").agg(
        F.sum(line_revenue()).cast("decimal(38,2)").alias("revenue"),
        F.count_distinct("order_id").alias("orders"),
    )


def customer_lifetime_value(orders: DataFrame, lines: DataFrame, customers: DataFrame,
                            min_orders: int = 2) -> DataFrame:
    """Live spend and order count of customers with at least ``min_orders`` orders."""
    per_order = live_order_totals(orders, lines)
    per_customer = per_order.groupBy("customer_id").agg(
        F.sum("order_total").cast("decimal(38,2)").alias("total_spending"),
        F.count(F.lit(1)).alias("order_count"),
    ).filter(F.col("order_count") >= min_orders)
    names = customers.select("customer_id", full_name().alias("customer_name"))
    return per_customer.join(names, "customer_id").select(
        "customer_id", "customer_name", "total_spending", "order_count"
    ).orderBy(F.col("total_spending").desc_nulls_last())


def monthly_department_revenue(orders: DataFrame, lines: DataFrame, products: DataFrame,
                               departments: DataFrame) -> DataFrame:
    """Live revenue, units and distinct orders per month and department."""
    rows = _line_departments(
        live_lines(orders, lines).withColumn("sales_month", sales_month()), products, departments
    )
    grouped = rows.groupBy("sales_month", F.lower("department_name").alias("_dept")).agg(
        F.min("department_name").alias("department_name"),
        F.sum(line_revenue()).cast("decimal(38,2)").alias("revenue"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.count_distinct("order_id").alias("orders"),
    )
    return grouped.select("sales_month", "department_name", "revenue", "units", "orders")


def department_distinct_buyers_approx(orders: DataFrame, lines: DataFrame, products: DataFrame,
                                      departments: DataFrame) -> DataFrame:
    """Per department: exact live line count and approximate distinct buyers."""
    rows = _line_departments(live_lines(orders, lines), products, departments)
    return rows.groupBy("department_name").agg(
        F.count(F.lit(1)).alias("lines"), approx_distinct("customer_id").alias("buyers_approx"))


def product_revenue_rank_in_department(orders: DataFrame, lines: DataFrame,
                                       products: DataFrame, departments: DataFrame) -> DataFrame:
    """Live revenue per product and its rank within the department."""
    per_product = live_lines(orders, lines).groupBy("product_id").agg(
        F.sum(line_revenue()).cast("decimal(38,2)").alias("revenue")
    )
    prods = products.select("product_id", "product_name", "department_id")
    depts = departments.select("department_id", "department_name")
    joined = per_product.join(prods, "product_id").join(depts, "department_id")
    ranked = rank_desc(joined, "revenue", by=["department_id"], alias="dept_rank")
    return ranked.select("department_name", "product_id", "product_name", "revenue", "dept_rank")


def sales_fact_lines(orders: DataFrame, lines: DataFrame, employees: DataFrame,
                     teams: DataFrame, products: DataFrame, departments: DataFrame) -> DataFrame:
    """Denormalised live order lines with month, customer, seller, team and department."""
    emps = employees.select("employee_id", "team_id")
    tms = teams.select("team_id", "team_name", "team_type")
    prods = products.select("product_id", "department_id")
    depts = departments.select("department_id", "department_name")
    live = live_orders(orders, *ORDER_COLS[1:])
    rows = (
        lines.join(live, "order_id")
        .join(emps, "employee_id")
        .join(tms, "team_id")
        .join(prods, "product_id")
        .join(depts, "department_id")
    )
    return rows.select(
        "orderitem_id", "order_id", sales_month().alias("sales_month"), "customer_id",
        "employee_id", "team_name", "team_type", "department_name", "quantity", "unit_price",
        line_revenue().alias("revenue"),
    )


def multi_product_orders(orders: DataFrame, lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders of any status with more than one line, with distinct product count."""
    per_order = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("product_id").alias("product_count"),
    ).filter(F.col("n_lines") > 1)
    owners = one_per_order(orders, "customer_id").join(
        customers.select("customer_id"), "customer_id", "left_semi"
    )
    return per_order.join(owners, "order_id").select("customer_id", "order_id", "product_count")


def order_line_detail(orders: DataFrame, lines: DataFrame, customers: DataFrame,
                      customer_id: int, order_id: int | Column) -> DataFrame:
    """Every line of one order, if the order belongs to the given customer.

    The name is null if the customer is unknown.

    ``order_id`` is a literal id or a one-value Column such as a scalar subquery.
    """
    order = one_per_order(orders.filter(
        (F.col("order_id") == order_id) & (F.col("customer_id") == customer_id)
    ), "customer_id")
    cust = customers.filter(F.col("customer_id") == customer_id).select(
        "customer_id", full_name().alias("customer_name")
    )
    return lines.filter(F.col("order_id") == order_id).join(order, "order_id").join(
        cust, "customer_id", "left"
    ).select(
        "orderitem_id", "order_id", "product_id", "quantity", "unit_price", "customer_id",
        "customer_name",
    )


def first_multi_line_order(orders: DataFrame, lines: DataFrame, customer_id: int) -> DataFrame:
    """The customer's smallest order id having at least two lines (one row or none)."""
    mine = orders.filter(F.col("customer_id") == customer_id).select("order_id").distinct()
    counts = lines.join(mine, "order_id").groupBy("order_id").count().filter("count >= 2")
    return counts.agg(F.min("order_id").alias("order_id"))


def line_price_deviation(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Priced lines sold at a price other than the product's catalogue price."""
    prods = products.select("product_id", F.col("unit_price").alias("catalogue_price"))
    return lines.filter(F.col("unit_price").isNotNull()).join(prods, "product_id").filter(
        F.col("unit_price") != F.col("catalogue_price")
    ).select(
        "orderitem_id", "order_id", "product_id", "unit_price", "catalogue_price",
        (F.col("unit_price") - F.col("catalogue_price")).cast("decimal(19,2)").alias("difference"),
    )


def orders_without_lines(orders: DataFrame, raw_lines: DataFrame) -> DataFrame:
    """Orders whose id appears in no order line."""
    return one_per_order(orders, "customer_id", "created_at", "current_status").join(
        raw_lines.select("order_id"), "order_id", "left_anti")


def report_reconciliation(orders: DataFrame, lines: DataFrame, products: DataFrame,
                          departments: DataFrame, employees: DataFrame, teams: DataFrame,
                          locations: DataFrame) -> DataFrame:
    """One row per measure: the total revenue of each revenue report, and that of
    cancelled lines whose product is known; 0 when there is none.

    Every line is read once.  What a report leaves out (unknown products,
    sellers, teams or places) is marked on the line's order and product, and each
    total sums the lines that its report would count.
    """
    sellers = employees.join(teams.select("team_id", F.lit(True).alias("in_team")), "team_id", "left").join(
        locations.select("postal_code", F.lit(True).alias("placed")), "postal_code", "left").select(
        "employee_id", F.lit(True).alias("known_seller"), "in_team", "placed")
    owners = one_per_order(orders, "employee_id", "current_status").join(sellers, "employee_id", "left").select(
        "order_id", is_live().alias("live"), is_cancelled().alias("cancelled"), "in_team", "placed")
    goods = products.select("product_id", "department_id").join(departments.select(
        "department_id", F.lit(True).alias("in_department")), "department_id", "left").select(
        "product_id", F.lit(True).alias("known_product"), "in_department")
    counted = {
        "department_sales": "in_department",
        "department_sales_live": "live AND in_department",
        "monthly_performance": "live",
        "employee_ranking": "live AND in_team",
        "regional_department_revenue": "live AND placed AND in_department",
        "cancelled_lines": "cancelled AND known_product",
    }
    totals = lines.select("order_id", "product_id", line_revenue().alias("revenue")).join(
        owners, "order_id", "left").join(goods, "product_id", "left").agg(*[
            sum_or_zero(F.when(F.expr(rule), F.col("revenue"))).cast("decimal(38,2)").alias(name)
            for name, rule in counted.items()])
    return totals.unpivot([], list(counted), "measure", "revenue")


def team_revenue_share(orders: DataFrame, lines: DataFrame, employees: DataFrame,
                       teams: DataFrame) -> DataFrame:
    """Live revenue per team of any type and its share of all teams' revenue.

    The company total is a scalar subquery over the per-team rows, evaluated
    once before the main plan.
    """
    per_order = _seller_lines(orders, lines, employees, teams)
    per_team = per_order.groupBy("team_id", "team_name", "team_type").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("order_total").cast("decimal(38,2)").alias("revenue"))
    total = per_team.agg(F.sum("revenue")).scalar()
    return per_team.select(
        "team_id", "team_name", "team_type", "orders", "revenue",
        F.try_divide(F.col("revenue").cast("double"), total.cast("double")).alias("revenue_share"))


def payment_reconciliation(orders: DataFrame, lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders whose paid amount differs from the value of their lines.

    Lines and payments are totalled per order before they meet, so several
    payments never multiply an order's lines.
    """
    paid = payments.where(F.lower("current_status") == "paid").select(
        "payment_id", "order_id", "amount").dropDuplicates(["payment_id"]).groupBy("order_id").agg(
        F.sum("amount").alias("paid"))
    value = lines.groupBy("order_id").agg(F.sum(line_revenue()).alias("value"))
    zero = F.lit(0).cast("decimal(38,2)")
    both = one_per_order(orders, "customer_id", "current_status").join(value, "order_id", "left").join(
        paid, "order_id", "left").select(
        "order_id", "customer_id", F.col("current_status").alias("order_status"),
        F.coalesce(F.col("value").cast("decimal(38,2)"), zero).alias("order_total"),
        F.coalesce(F.col("paid").cast("decimal(38,2)"), zero).alias("paid_amount"))
    return both.where("order_total <> paid_amount").withColumn(
        "difference", (F.col("paid_amount") - F.col("order_total")).cast("decimal(38,2)"))


def product_rating_summary(reviews: DataFrame, products: DataFrame,
                           departments: DataFrame) -> DataFrame:
    """Reviews, mean rating and number of each rating per reviewed product.

    Only ratings from 1 to 5 count, and a customer's first valid review of a product.
    """
    counted = reviews.where(F.col("rating").between(1, 5)).groupBy("customer_id", "product_id").agg(
        F.min_by("rating", "review_id").alias("rating"))
    per_product = counted.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("rating").alias("mean_rating"),
        *[F.count_if(F.col("rating") == n).alias(f"rating_{n}") for n in range(1, 6)])
    return per_product.join(products.select("product_id", "product_name", "department_id"), "product_id").join(
        departments.select("department_id", "department_name"), "department_id", "left").select(
        "product_id", "product_name", "department_name", *per_product.columns[1:])
