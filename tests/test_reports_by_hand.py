"""Reports on a few rows whose results are worked out by hand.  All names are made up."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from storelens import model
from storelens.plans import customers, integrity, sales


def frame(spark, name, rows):
    return spark.createDataFrame(rows, model.SCHEMAS[name])


def day(n, month=1):
    return dt.datetime(2025, month, n)


@pytest.fixture(scope="module")
def shop(spark):
    """Two sellers in two states, one order each of every kind."""
    return {
        "orders": frame(spark, "customer_orders", [
            (1, 1, day(1), None, "Delivered", 5), (2, 1, day(2), None, "Shipped", 6),
            (3, 2, day(3), None, "CANCELLED", 5), (4, 9, day(4), None, "Pending", 99)]),
        "lines": frame(spark, "orderitems", [
            (10, 1, 7, 2, D("1.50")), (11, 1, 8, 1, D("10.00")), (12, 2, 7, 1, None),
            (13, 2, 77, 1, D("5.00")), (14, 3, 7, 4, D("1.00")), (15, 4, 8, 1, D("20.00")),
            (16, 404, 7, 1, D("0.50"))]),
        "products": frame(spark, "products", [(7, "Pen", 1, D("1.50")), (8, "Desk", 2, D("10.00"))]),
        "departments": frame(spark, "prod_department", [(1, "Office"), (2, "Home")]),
        "employees": frame(spark, "employees", [
            (5, "A", "B", "t", "e", None, "10115", 1), (6, "C", "D", "t", "f", None, None, 1)]),
        "teams": frame(spark, "teams", [(1, "North", "Sales", "10115", None)]),
        "locations": frame(spark, "locations", [("10115", "Berlin", "Berlin")]),
        "customers": frame(spark, "customers", [(1, "Ada", "Ott", "t", "e", None, None)]),
    }


def test_reconciliation_of_all_six_measures(shop):
    got = sales.report_reconciliation(*[shop[k] for k in (
        "orders", "lines", "products", "departments", "employees", "teams", "locations")])
    assert {r.measure: r.revenue for r in got.collect()} == {
        "department_sales": D("37.50"), "department_sales_live": D("33.00"),
        "monthly_performance": D("38.00"), "employee_ranking": D("18.00"),
        "regional_department_revenue": D("13.00"), "cancelled_lines": D("4.00")}
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("orderitem") <= 1


def test_regional_revenue(shop):
    got = sales.regional_department_revenue(*[shop[k] for k in (
        "orders", "lines", "employees", "locations", "products", "departments")]).collect()
    assert sorted(D(r["regional_revenue"]) for r in got) == [D("3.00"), D("10.00")]


def test_orders_with_several_lines(shop):
    got = sales.multi_product_orders(shop["orders"], shop["lines"], shop["customers"])
    assert sorted(map(tuple, got.collect())) == [(1, 1, 2), (1, 2, 2)]


def test_lines_of_an_unknown_customer_have_no_name(shop):
    got = sales.order_line_detail(shop["orders"], shop["lines"], shop["customers"], 9, 4).collect()
    assert [(r.orderitem_id, r.customer_name) for r in got] == [(15, None)]
    assert sales.order_line_detail(shop["orders"], shop["lines"], shop["customers"], 1, 4).count() == 0


def test_revenue_share_without_revenue(shop):
    free = shop["lines"].withColumn("unit_price", F.lit(0).cast("decimal(18,2)"))
    got = sales.team_revenue_share(shop["orders"], free, shop["employees"], shop["teams"]).collect()
    assert [r.revenue_share for r in got] == [None]


def test_accounts_merge_along_chains(spark):
    rows = [(1, "a@x", "1"), (2, " A@X ", "2"), (3, "c@x", "2 "), (4, None, " "), (5, "", " "), (6, "1", "6")]
    people = frame(spark, "customers", [(i, "n", "n", t, e, None, None) for i, e, t in rows])
    got = customers.merge_accounts(people).collect()
    assert sorted(map(tuple, got)) == [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1), (6, 6, 1)]


def test_payments_never_multiply_lines(spark, shop):
    paid = [(1, 1, "CC", day(1), None, D("6.00"), "Paid"), (2, 1, "CC", day(1), None, D("7.00"), "PAID"),
            (2, 1, "CC", day(1), None, D("7.00"), "PAID"), (3, 2, "PP", day(1), None, D("9.00"), "Unpaid"),
            (4, 3, "PP", day(1), None, None, "Paid"), (5, 404, "PP", day(1), None, D("1.00"), "Paid")]
    got = sales.payment_reconciliation(shop["orders"], shop["lines"], frame(spark, "payments", paid))
    assert sorted((r.order_id, r.difference) for r in got.collect()) == [
        (2, D("-5.00")), (3, D("-4.00")), (4, D("-20.00"))]


def test_first_valid_rating_of_a_customer_counts(spark, shop):
    reviews = [(1, 1, 7, 9), (2, 1, 7, 2), (3, 1, 7, 5), (4, 2, 7, 5), (4, 2, 7, 5), (5, 3, 404, 1), (6, 3, 8, None)]
    rows = frame(spark, "reviews", [(i, c, p, n, None, day(1), day(1)) for i, c, p, n in reviews])
    got = sales.product_rating_summary(rows, shop["products"], shop["departments"]).collect()
    assert [tuple(r) for r in got] == [(7, "Pen", "Office", 2, 3.5, 0, 1, 0, 0, 1)]


def test_quarantine_follows_a_chain_of_any_length(spark):
    # Each order here names the order before it as its customer; the first names none.
    chain = frame(spark, "customer_orders", [(i, i - 1, day(1), None, "Pending", 5) for i in range(1, 25)])
    got = integrity.quarantine_closure(
        {"customer_orders": chain}, [("customer_orders", "customer_id", "customer_orders", "order_id")])
    assert {r.row_key: r.reason for r in got.collect()} == {
        "1": "orphan", **{str(i): "cascade" for i in range(2, 25)}}


def test_building_a_report_starts_no_job(spark, shop):
    context = spark.sparkContext
    context.setJobGroup("building", "reports")
    try:
        orders, lines, staff, teams = (shop[k] for k in ("orders", "lines", "employees", "teams"))
        sales.employee_ranking(orders, lines, staff, teams)
        sales.team_leaderboard(orders, lines, staff, teams)
        sales.product_revenue_rank_in_department(orders, lines, shop["products"], shop["departments"])
        integrity.foreign_key({"customer_orders": orders, "orderitems": lines, "employees": staff})
        assert list(context.statusTracker().getJobIdsForGroup("building")) == []
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
