"""Loaders and store maintenance on small tables built here."""

import datetime as dt
import itertools
import os
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from storelens import jobs, model
from storelens.plans import loading, sales
from storelens.session import new_work_folder


def frame(spark, table, rows):
    return spark.createDataFrame(rows, model.SCHEMAS[table])


T0 = dt.datetime(2025, 1, 1)


def test_load_customers_quarantines_every_rule(spark):
    locations = frame(spark, "locations", [("01067", "Dresden", "Berlin")])
    customers = frame(spark, "customers", [
        (1, "A", "a", "t1", "a@x", None, "01067"),
        (1, "A", "a", "t1", "a@x", None, "01067"),     # re-sent copy collapses
        (2, "B", "b", "t2", "B@x", None, None),
        (3, "C", "c", "t3", "b@x", None, None),        # shares 2's email ignoring case
        (4, None, "d", "t4", "d@x", None, None),       # missing first name
        (5, "E", "e", "t5", "e@x", "x" * 201, None),   # address too long
        (6, "F", "f", "t6", "f@x", None, "1067"),      # unknown postal code
        (7, "G", "g", "t7", "g@x", None, None),
        (7, "G", "g", "t7", "g2@x", None, None),       # key held by two distinct rows
    ])
    out = new_work_folder(spark, "test-load-customers")
    summary = loading.load_customers(customers, locations, out).collect()[0]
    assert tuple(summary) == (9, 8, 1, 7)
    loaded = [r["customer_id"] for r in spark.read.parquet(f"{out}/customers").collect()]
    assert loaded == [1]
    rules = {r["row_key"]: sorted(r["rules"]) for r in
             spark.read.parquet(f"{out}/quarantine/customers").collect()}
    assert rules["3"] == ["unique:email"] and rules["2"] == ["unique:email"]
    assert rules["4"] == ["not_null"]
    assert rules["5"] == ["length"]
    assert rules["6"] == ["foreign_key:postal_code"]
    assert rules["7"] == ["primary_key"]


def test_load_orderitems_keeps_first_line_per_product(spark):
    orders = frame(spark, "customer_orders", [(1, 1, T0, None, "Pending", 1)])
    products = frame(spark, "products", [(5, "p", 1, D("1.00"))])
    lines = frame(spark, "orderitems", [
        (10, 1, 5, 1, D("1.00")), (11, 1, 5, 0, D("1.00")), (12, 2, 5, -1, D("1.00")),
        (13, 1, 6, 1, D("1.00")), (14, 1, 5, 1, None)])
    out = new_work_folder(spark, "test-load-lines")
    assert tuple(loading.load_orderitems(lines, orders, products, out).collect()[0]) == (5, 5, 1, 4)


def test_load_orders_spells_status_from_the_list(spark):
    customers = frame(spark, "customers", [(1, "a", "a", "t", "e", None, None)])
    employees = frame(spark, "employees", [(1, "a", "a", "t", "e", None, None, 1)])
    orders = frame(spark, "customer_orders", [
        (1, 1, T0, None, "cancelled", 1), (2, 1, T0, None, "On Hold", 1),
        (3, 2, T0, None, "Pending", 1), (4, 1, T0, None, "Pending", 9)])
    out = new_work_folder(spark, "test-load-orders")
    assert tuple(loading.load_orders(orders, customers, employees, out).collect()[0]) == (4, 4, 1, 3)
    assert spark.read.parquet(f"{out}/orders").collect()[0]["current_status"] == "Cancelled"


def test_reference_rejection_cascades_to_children(spark):
    tables = {
        "locations": frame(spark, "locations", [("10115", "Berlin", "Berlin"),
                                                 ("20095", "Hamburg", "hamburg")]),
        "prod_department": frame(spark, "prod_department", [(1, "Tech"), (2, "tech")]),
        "warehouses": frame(spark, "warehouses", [(1, "W", None, "99999"), (2, "V", None, None)]),
        "teams": frame(spark, "teams", [(1, "T", "Sales", "10115", 1), (2, "U", "Support", "10115", None),
                                        (3, "S", "Logistics", "10115", 2)]),
        "employees": frame(spark, "employees", [(1, "a", "a", "t1", "e1", None, None, 1),
                                                (2, "b", "b", "t2", "e2", None, "10115", 3)]),
        "products": frame(spark, "products", [(1, "p", 1, D("1.00")), (2, "q", 3, D("1.00"))]),
    }
    out = new_work_folder(spark, "test-load-reference")
    got = {r[0]: tuple(r[1:]) for r in loading.load_reference_tables(tables, out).collect()}
    assert got == {
        "locations": (2, 2, 0), "prod_department": (2, 0, 2), "warehouses": (2, 1, 1),
        "teams": (3, 1, 2), "employees": (2, 1, 1), "products": (2, 0, 2),
    }


def test_conform_applies_default_only_to_omitted_columns(spark):
    rows = spark.createDataFrame([(1, 2, 7, "2025-03-04"), (3, 4, None, None)],
                                 "product_id bigint, warehouse_id bigint, reorder_threshold bigint, "
                                 "updated_at string")
    got = [tuple(r) for r in loading.conform(rows, "inventory").orderBy("product_id").collect()]
    assert got == [(1, 2, 0, 7, dt.datetime(2025, 3, 4)), (3, 4, 0, None, None)]
    explicit = spark.createDataFrame([(1, 2, None, 3.5, None)],
                                     "product_id long, warehouse_id long, quantity_on_hand int, "
                                     "reorder_threshold double, updated_at string")
    assert tuple(loading.conform(explicit, "inventory").collect()[0])[2:4] == (None, 4)


def test_shipment_merge_ignores_order_and_repeats(spark):
    mk = dt.datetime
    versions = [
        (1, 10, 1, "Picked", mk(2025, 1, 1), mk(2025, 1, 1), None),
        (1, 10, 1, "Delivered", mk(2025, 1, 1), mk(2025, 1, 3), mk(2025, 1, 3)),
        (1, 10, 1, "In Transit", mk(2025, 1, 1), mk(2025, 1, 2), None),
        (2, 11, 1, "Picked", mk(2025, 1, 1), mk(2025, 1, 1), None),
    ]
    expected = {(1, "Delivered"), (2, "Picked")}
    for perm in itertools.islice(itertools.permutations(versions), 0, 24, 5):
        first, second = frame(spark, "shipments", list(perm[:2])), frame(spark, "shipments", list(perm[2:]))
        merged = loading.merge_shipments(loading.merge_shipments(None, first), second)
        again = loading.merge_shipments(merged, second)
        assert {(r[0], r[3]) for r in merged.collect()} == expected
        assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))


def test_repeated_keys_are_flagged_with_one_shuffle_of_the_rows(spark, tmp_path):
    spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (2, "c"), (None, "d"), (None, "e")],
                          "id long, name string").write.parquet(f"{tmp_path}/rows")
    flagged = loading.flag_repeated(spark.read.parquet(f"{tmp_path}/rows").distinct(), ["id"], "twice")
    assert sorted((r.name, r.id, r.twice) for r in flagged.collect()) == [
        ("a", 1, False), ("b", 2, True), ("c", 2, True), ("d", None, False), ("e", None, False)]
    assert "ReusedExchange" in flagged._jdf.queryExecution().executedPlan().toString()


def test_department_sales_round_the_mean_price_once(spark):
    # 500,000 lines at 0.01 and 500,001 at 0.00: the mean is 0.0049999950 (0.00 when
    # rounded once), which avg's six-place quotient would round up to 0.01.
    lines = spark.range(1_000_001).selectExpr(
        "id AS orderitem_id", "id AS order_id", "1L AS product_id", "1 AS quantity",
        "CAST(IF(id < 500000, 0.01, 0.00) AS decimal(10,2)) AS unit_price")
    report = {r[0]: tuple(r[1:]) for r in sales.department_sales(
        frame(spark, "prod_department", [(1, "Tech"), (2, "Empty")]),
        frame(spark, "products", [(1, "Pen", 1, D("0.01"))]), lines).collect()}
    assert report["Tech"] == (1_000_001, 1_000_001, D("5000.00"), D("0.00"))
    assert report["Empty"][3] == D("0.00")


def test_values_that_do_not_fit_are_quarantined(spark):
    folder, out = new_work_folder(spark, "test-misfits"), new_work_folder(spark, "test-misfits-out")
    tables = {
        "locations": [("ab1", "A", "Berlin"), ("AB1", "B", "Berlin"), ("10115", "Berlin", "Berlin")],
        "prod_department": [("1", "Pens"), ("two", "Ink"), (None, "Paper")],
        "warehouses": [(1, "Hub", None, None)], "teams": [(1, "T", "Sales", "10115", None)],
        "employees": [(1, "a", "a", "t1", "e1", None, None, 1)],
        "products": [("7", "Pen", "1", "1.50"), ("8", "Nib", "1", "1.505"), ("9", "Cap", "two", "1.00")]}
    for name, rows in tables.items():
        types = model.SCHEMAS[name] if name not in ("prod_department", "products") else [
            f.name for f in model.SCHEMAS[name].fields]
        spark.createDataFrame(rows, types).write.parquet(f"{folder}/{name}.parquet")
    got = {r[0]: tuple(r[1:]) for r in jobs.load_reference_tables(spark, folder, out).collect()}
    assert got["prod_department"] == (3, 1, 2) and got["products"] == (3, 1, 2)
    assert got["locations"] == (3, 1, 2)  # postal codes that differ in letter case only
    rejected = {r["row_key"]: r for r in spark.read.parquet(f"{out}/quarantine/products").collect()}
    assert rejected["8"]["rules"][0] == "type:unit_price" and "1.505" in rejected["8"]["row"]
    assert "type:department_id" in rejected["9"]["rules"] and '"two"' in rejected["9"]["row"]
    assert spark.read.parquet(f"{out}/products").first()["unit_price"] == D("1.50")


def test_text_extracts_load_what_fits(spark):
    out = new_work_folder(spark, "test-texts")
    rows = [("1", "2", "3", "4", "5.00"), ("1", "2", "3", "4", "5.00"), ("2", "2", "3", "many", "1e99"),
            ("x", None, None, None, None), (None, "2", "3", "99999999999", "5"), ("3", " 2 ", "3", "4", None)]
    names = model.SCHEMAS["orderitems"].fieldNames()
    wrong = loading.load_texts({"orderitems": spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names))}, out)
    assert sorted(map(tuple, wrong.collect()), key=str) == [
        ("orderitems", "2", "quantity", "many"), ("orderitems", "2", "unit_price", "1e99"),
        ("orderitems", "x", "orderitem_id", "x"), ("orderitems", None, "quantity", "99999999999")]
    loaded = spark.read.parquet(f"{out}/orderitems")
    assert loaded.dtypes == frame(spark, "orderitems", []).dtypes
    assert sorted(map(tuple, loaded.collect())) == [(1, 2, 3, 4, D("5.00")), (3, 2, 3, 4, None)]
    assert {tuple(r) for r in spark.read.parquet(f"{out}/quarantine/orderitems").collect()} == set(rows[2:5])


def test_nightly_run_counts_each_report_and_follows_the_extracts(spark, sf0001):
    folder = new_work_folder(spark, "test-nightly-extracts")
    for name in model.SCHEMAS:
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    counts = dict(jobs.nightly_report_run(spark, folder).collect())
    assert counts == {report.__name__: report(spark, folder).count() for report in jobs.NIGHTLY_REPORTS}
    spark.createDataFrame([(99, "New")], model.SCHEMAS["prod_department"]).write.mode("append").parquet(
        f"{folder}/prod_department.parquet")
    assert dict(jobs.nightly_report_run(spark, folder).collect())["department_sales"] == counts["department_sales"] + 1
