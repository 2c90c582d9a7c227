"""The whole-store load and the demand forecast.  All rows are made up for the tests."""

import datetime as dt
from decimal import Decimal as D

import pytest

from storelens import jobs, model
from storelens.plans import integrity, loading, planning


def frame(spark, name, rows):
    return spark.createDataFrame(rows, model.SCHEMAS[name])


def test_a_loaded_store_breaks_no_rule(spark, odd, tmp_path):
    counts = {r.table_name: r for r in jobs.load_store(spark, odd, str(tmp_path)).collect()}
    assert len(counts) == 15
    loaded = {n: spark.read.parquet(f"{tmp_path}/{model.MODEL_NAME.get(n, n)}") for n in loading.LOAD_ORDER}
    for name, table in loaded.items():
        row = counts[model.MODEL_NAME.get(name, name)]
        assert row.rows_loaded == table.count()
        assert row.rows_quarantined == spark.read.parquet(f"{tmp_path}/quarantine/{row.table_name}").count()
    for check in (integrity.not_null, integrity.primary_key, integrity.unique, integrity.foreign_key,
                  integrity.type_bounds):
        assert check(loaded).count() == 0, check
    assert integrity.rating_range(loaded["reviews"]).count() == 0
    assert integrity.return_quantity(loaded["returnitems"], loaded["orderitems"]).count() == 0


def test_reviews_keep_the_first_valid_one(spark):
    day = dt.datetime(2025, 1, 1)
    loaded = {"customers": frame(spark, "customers", [(1, "A", "B", "1", "a", None, None)]),
              "products": frame(spark, "products", [(7, "Pen", 1, D("1.50"))])}
    reviews = frame(spark, "reviews", [
        (1, 1, 7, 9, None, day, day), (2, 1, 7, 5, None, day, day), (2, 1, 7, 5, None, day, day),
        (3, 1, 7, 4, None, day, day), (4, 2, 7, 4, None, day, day), (5, 1, 7, None, None, day, day)])
    got = {r.review_id: r.rules for r in loading.tag_reviews(reviews, loaded).collect()}
    assert got == {1: ["rating"], 2: [], 3: ["unique:customer_id,product_id"],
                   4: ["foreign_key:customer_id"], 5: ["not_null"]}


def test_returned_lines_cannot_exceed_what_was_sold(spark):
    day = dt.datetime(2025, 1, 1)
    lines = frame(spark, "orderitems", [(10, 1, 7, 2, D("1.50")), (11, 1, 8, 2, D("1.50"))])
    loaded = {"order_returns": frame(spark, "order_returns", [(5, 1, 1, day, None, "Received", None)]),
              "orderitems": lines.where("orderitem_id = 10")}
    rows = frame(spark, "returnitems", [(5, 10, 2, None), (5, 11, 3, "x" * 201), (6, 10, 3, None)])
    got = {(r.return_id, r.orderitem_id): set(r.rules)
           for r in loading.tag_returnitems(rows, lines, loaded).collect()}
    assert got == {(5, 10): set(), (5, 11): {"length", "return_quantity", "foreign_key:orderitem_id"},
                   (6, 10): {"return_quantity", "foreign_key:return_id"}}


@pytest.fixture(scope="module")
def forecast(spark):
    """Three periods of ten days: pens sell 4, 8 and 6 units, oldest first; a desk once."""
    newest = dt.datetime(2025, 3, 30, 12)
    orders = [(n, 1, newest - dt.timedelta(days=age), None, status, 5) for n, age, status in [
        (1, 29, "Shipped"), (2, 15, "Shipped"), (3, 0, "Shipped"), (4, 1, "cancelled")]]
    lines = [(10, 1, 7, 4, D(1)), (11, 2, 7, 8, D(1)), (12, 3, 7, 6, D(1)), (13, 4, 7, 99, D(1)),
             (14, 3, 8, 1, D(9))]
    got = planning.demand_forecast(
        frame(spark, "customer_orders", orders + orders[:1]), frame(spark, "orderitems", lines),
        frame(spark, "products", [(7, "Pen", 1, D(1)), (8, "Desk", 1, D(9)), (9, "Lamp", 1, D(9))]),
        frame(spark, "inventory", [(7, 1, 3, 2, None), (7, 2, None, 2, None)]),
        days=10, decay=0.5, safety=1.0)
    return {r.product_id: r for r in got.collect()}


def test_forecast_weighs_newer_periods_more(forecast):
    pen = forecast[7]
    assert pen.forecast_units == pytest.approx((6 + 8 / 2 + 4 / 4) / 1.75, abs=1e-4)
    assert pen.last_forecast == pytest.approx((8 + 4 / 2) / 1.5, abs=1e-4)
    assert (pen.last_units, pen.on_hand, pen.current_threshold, pen.suggested_threshold) == (6, 3, 4, 8)


def test_forecast_of_new_and_unsold_products(forecast):
    assert (forecast[8].forecast_units, forecast[8].last_forecast) == (1.0, None)
    assert (forecast[9].forecast_units, forecast[9].suggested_threshold, forecast[9].last_units) == (0.0, 0, 0)


def test_lines_sent_twice_count_once_and_are_not_held_by_key(spark, odd):
    orders = spark.createDataFrame([(1, "Shipped"), (1, "Shipped"), (2, "Delivered"), (3, "cancelled")],
                                   "order_id long, current_status string")
    lines = spark.createDataFrame([(1, 10), (1, 10), (1, 20), (2, 10), (2, 20), (2, 30), (3, 10), (3, 30), (2, 99)],
                                  "order_id long, product_id long")
    products = spark.createDataFrame([(10,), (20,), (30,)], "product_id long")
    got = {(r.product_id, r.position): r[2:] for r in planning.bought_together(orders, lines, products).collect()}
    assert got == {(10, 1): (20, 2, 1.0), (10, 2): (30, 1, 1.0), (20, 1): (10, 2, 1.0), (20, 2): (30, 1, 1.0),
                   (30, 1): (10, 1, 1.0), (30, 2): (20, 1, 1.0)}
    plan = jobs.products_bought_together(spark, odd)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [orderitem_id" not in plan
