"""Sales and fulfilment reports on small hand-built tables covering edge cases."""

import datetime as dt
from decimal import Decimal as D

import pytest

from storelens import model
from storelens.plans import returns, sales


def frame(spark, table, rows):
    return spark.createDataFrame(rows, model.SCHEMAS[table])


T = dt.datetime(2025, 3, 1, 12, 0)


@pytest.fixture(scope="module")
def store(spark):
    departments = frame(spark, "prod_department", [
        (1, "Tech"), (2, "Office"), (3, "Empty"), (4, "Unsold"), (5, "Cancelled only")])
    products = frame(spark, "products", [
        (10, "Laptop", 1, D("100.00")), (11, "Pen", 2, D("1.00")), (12, "Lamp", 4, D("5.00")),
        (13, "Chair", 5, D("50.00")), (14, "Ghost", 99, D("1.00"))])
    orders = frame(spark, "customer_orders", [
        (1, 100, T, None, "Delivered", 7),
        (2, 100, T, None, "CANCELLED", 7),
        (3, 101, T, None, "On Hold", 8),
        (4, 102, T, None, "Pending", 7),     # no lines
    ])
    lines = frame(spark, "orderitems", [
        (1000, 1, 10, 1, D("10.00")),
        (1001, 1, 11, 9, D("20.00")),
        (1002, 2, 13, 1, D("60.00")),
        (1003, 3, 11, 2, None),              # no price: adds nothing
        (1004, 3, 14, 1, D("1.00")),         # product of an unknown department
    ])
    employees = frame(spark, "employees", [
        (7, "Ada", "Lang", "t", "e", None, "10115", 1),
        (8, "Ada", "Lang", "t", "e", None, None, 2)])
    teams = frame(spark, "teams", [(1, "Sales A", "Sales", "10115", None),
                                   (2, "People", "HR", "10115", None)])
    return dict(departments=departments, products=products, orders=orders, lines=lines,
                employees=employees, teams=teams)


def test_department_sales_keeps_every_department_and_counts_cancelled(spark, store):
    rows = {r[0]: tuple(r[1:]) for r in sales.department_sales(
        store["departments"], store["products"], store["lines"]).collect()}
    # Lines of 1 x 10.00 and 9 x 20.00 plus a priceless line: mean of priced lines only.
    assert rows["Tech"] == (1, 1, D("10.00"), D("10.00"))
    assert rows["Office"] == (2, 11, D("180.00"), D("20.00"))
    assert rows["Empty"] == (0, 0, D("0.00"), D("0.00"))
    assert rows["Unsold"] == (0, 0, D("0.00"), D("0.00"))
    assert rows["Cancelled only"] == (1, 1, D("60.00"), D("60.00"))
    live = {r[0]: tuple(r[1:]) for r in sales.department_sales(
        store["departments"], store["products"], store["lines"], store["orders"],
        exclude_cancelled=True).collect()}
    assert live["Cancelled only"] == (0, 0, D("0.00"), D("0.00"))
    assert live["Office"] == rows["Office"]


def test_mean_price_rounds_half_up_exactly(spark):
    from pyspark.sql import functions as F
    from storelens.functions.columns import mean_half_up
    df = spark.createDataFrame([(D("0.01"), 2), (D("0.03"), 2), (D("-0.03"), 2), (D("1.00"), 3)],
                               "s decimal(18,2), n bigint")
    got = [r[0] for r in df.select(mean_half_up(F.col("s"), F.col("n"), 2)).collect()]
    assert got == [D("0.01"), D("0.02"), D("-0.02"), D("0.33")]


def test_monthly_performance_skips_cancelled_and_lineless_orders(spark, store):
    row = sales.monthly_performance(store["orders"], store["lines"]).collect()
    assert len(row) == 1
    assert tuple(row[0]) == ("2025-03", 2, D("191.00"), 2, D("95.500000"))


def test_rankings_share_ranks_and_merge_namesakes(spark):
    orders = frame(spark, "customer_orders", [
        (1, 1, T, None, "Delivered", 1), (2, 1, T, None, "Delivered", 2),
        (3, 1, T, None, "Delivered", 3), (4, 1, T, None, "Delivered", 4),
        (5, 1, T, None, "Delivered", 5)])
    lines = frame(spark, "orderitems", [
        (1, 1, 1, 1, D("5.00")), (2, 2, 1, 1, D("5.00")), (3, 3, 1, 1, D("3.00")),
        (4, 4, 1, 1, D("1.00")), (5, 5, 1, 1, D("9.00"))])
    employees = frame(spark, "employees", [
        (1, "A", "One", "t", "e", None, None, 1), (2, "B", "Two", "t", "e", None, None, 1),
        (3, "C", "Three", "t", "e", None, None, 1),
        (4, "C", "Three", "t", "e", None, None, 1),   # namesake in the same team
        (5, "H", "Arr", "t", "e", None, None, 2)])     # HR seller
    teams = frame(spark, "teams", [(1, "Sales", "Sales", "1", None), (2, "HR", "HR", "1", None)])
    ranked = sorted(tuple(r) for r in sales.employee_ranking(orders, lines, employees, teams).collect())
    assert ranked == [
        (1, "HR", "H Arr", D("9.00"), 1),
        (2, "Sales", "A One", D("5.00"), 1),
        (2, "Sales", "B Two", D("5.00"), 1),
        (4, "Sales", "C Three", D("4.00"), 3),
    ]
    board = [tuple(r) for r in sales.team_leaderboard(orders, lines, employees, teams).collect()]
    assert board == [("Sales", 4, D("14.00"))]


def test_high_value_returns_grades_and_mean(spark):
    rets = frame(spark, "order_returns", [
        (1, 1, 1, T, None, "Refunded", D("350.00")),
        (2, 2, 1, T, None, "Refunded", D("50.00")),
        (3, 3, 1, T, None, "Refunded", D("40.00")),
        (4, 4, 1, T, None, "Refunded", None),
        (5, 5, 1, T, None, "Refunded", D("10.00")),   # no lines, still in the mean
    ])
    lines = frame(spark, "returnitems", [
        (1, 10, 1, None), (2, 20, 1, None), (3, 30, 10, None), (5, 50, 1, None)])
    got = {r[0]: (r[2], r[4]) for r in returns.high_value_returns(rets, lines).collect()}
    # The mean of 350, 50, 40 and 10 is 112.50: only return 1 lies above it.
    assert got == {1: (1, "Significant")}


def test_rfm_segments_score_bounds_and_drop_cancelled_and_unknown(spark):
    from storelens.plans import customers as customer_plans

    day = dt.datetime
    customers = frame(spark, "customers", [
        (1, "Ann", "Lee", None, None, None, None), (2, "Bo", None, None, None, None, None),
        (3, "Cy", "Ray", None, None, None, None), (4, "Di", "Fox", None, None, None, None)])
    orders = frame(spark, "customer_orders", [
        (1, 1, day(2025, 6, 30, 23, 59), None, "Delivered", 7),
        (2, 2, day(2025, 5, 1, 10, 0), None, "Delivered", 7),
        (3, 2, day(2025, 5, 31, 0, 1), None, "Pending", 7),
        (4, 3, day(2025, 4, 1), None, "Delivered", 7),
        (5, 3, day(2025, 5, 1), None, "Delivered", 7),
        (6, 3, day(2025, 5, 30, 8, 0), None, "shipped", 7),
        (7, 3, day(2025, 7, 15), None, "cancelled", 7),   # cancelled: ignored
        (8, 3, day(2025, 7, 20), None, "Pending", 7),     # no lines: ignored
        (9, 9, day(2025, 8, 1), None, "Delivered", 7),    # unknown customer
        (10, 4, day(2024, 5, 30), None, "Delivered", 7),
    ])
    lines = frame(spark, "orderitems", [
        (100, 1, 10, 2, D("20.00")), (101, 2, 10, 1, None), (102, 3, 10, 1, None),
        (103, 4, 10, 1, D("5.00")), (104, 5, 10, 1, D("5.00")), (105, 6, 10, 1, D("10.00")),
        (106, 7, 10, 1, D("100.00")), (107, 9, 10, 1, D("50.00")), (108, 10, 10, 1, D("20.00")),
    ])
    got = {r[0]: tuple(r[1:]) for r in customer_plans.rfm_segments(
        sales.live_order_totals(orders, lines), customers).collect()}
    # Newest reported order is 2025-06-30; the mean spend is 80.00 / 4 = 20.00.
    assert got == {
        1: ("Ann Lee", day(2025, 6, 30, 23, 59), 0, 1, D("40.00"), 5, 1, 4, "new"),
        2: (None, day(2025, 5, 31, 0, 1), 30, 2, None, 5, 2, 1, "regular"),
        3: ("Cy Ray", day(2025, 5, 30, 8, 0), 31, 3, D("20.00"), 4, 3, 3, "regular"),
        4: ("Di Fox", day(2024, 5, 30), 396, 1, D("20.00"), 1, 1, 3, "lost"),
    }
