"""Integrity checks on small tables built here, compared with brute-force Python."""

import datetime as dt
from decimal import Decimal

from storelens import model
from storelens.plans import integrity


def frame(spark, table, rows):
    return spark.createDataFrame(rows, model.SCHEMAS[table])


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


T0 = dt.datetime(2025, 1, 2, 23, 59)
T1 = dt.datetime(2025, 1, 3, 0, 1)


def test_not_null_flags_each_required_null_once_per_distinct_row(spark):
    customers = frame(spark, "customers", [
        (1, "Ana", "Alt", "t1", None, None, None),
        (1, "Ana", "Alt", "t1", None, None, None),   # exact copy counts once
        (2, None, "Bauer", "t2", "b@x", None, None),
        (3, "Cem", "Cal", "t3", "c@x", None, None),  # optional columns may be null
        (4, "", "Dorn", "t4", "d@x", None, None),    # empty text is not null
    ])
    got = rows_of(integrity.not_null({"customers": customers}))
    assert got == [("customers", "not_null", "1", "email"),
                   ("customers", "not_null", "2", "first_name")]


def test_primary_key_counts_copies_and_reports_null_keys(spark):
    ships = frame(spark, "shipments", [
        (7, 1, 1, "Picked", T0, T0, None),
        (7, 1, 1, "Picked", T0, T0, None),
        (7, 1, 1, "Delivered", T0, T1, T1),
        (8, 1, 1, "Picked", T0, None, None),
    ])
    got = rows_of(integrity.primary_key({"shipments": ships}))
    assert ("shipments", "primary_key", "7|2025-01-02 23:59:00.000000", "2") in got
    assert ("shipments", "primary_key", "8", "null") in got
    assert len(got) == 2


def test_unique_ignores_case_exempts_null_and_flags_every_member(spark):
    customers = frame(spark, "customers", [
        (1, "a", "a", "T-1", "Mia@x.de", None, None),
        (2, "b", "b", "t-1", "mia@x.de", None, None),
        (2, "b", "b", "t-1", "mia@x.de", None, None),   # copy of 2
        (3, "c", "c", "t-3", " mia@x.de", None, None),  # a space makes it different
        (4, "d", "d", None, None, None, None),
        (5, "e", "e", None, None, None, None),
    ])
    got = rows_of(integrity.unique({"customers": customers}))
    assert got == [
        ("customers", "unique:email", "1", "Mia@x.de"),
        ("customers", "unique:email", "2", "mia@x.de"),
        ("customers", "unique:telephone", "1", "T-1"),
        ("customers", "unique:telephone", "2", "t-1"),
    ]


def test_foreign_key_text_ignores_case_and_status_lists(spark):
    locations = frame(spark, "locations", [("01067", "Dresden", "Berlin"), ("ab123", "X", "Hamburg")])
    customers = frame(spark, "customers", [
        (1, "a", "a", "t", "e", None, "1067"),   # lost its leading zero
        (2, "b", "b", "t", "e", None, "AB123"),  # case differs only
        (3, "c", "c", "t", "e", None, None),
    ])
    orders = frame(spark, "customer_orders", [
        (10, 1, T0, None, "delivered", 5),
        (11, 9, T0, None, "On Hold", 5),
    ])
    got = rows_of(integrity.foreign_key(
        {"locations": locations, "customers": customers, "customer_orders": orders}))
    assert got == [
        ("customer_orders", "foreign_key:current_status", "11", "On Hold"),
        ("customer_orders", "foreign_key:customer_id", "11", "9"),
        ("customers", "foreign_key:postal_code", "1", "1067"),
    ]


def test_enum_and_type_bounds(spark):
    teams = frame(spark, "teams", [
        (1, "A", "sales", "10115", None), (2, "B", "Support", "10115", None),
        (3, "C", " IT", "10115", None), (4, "D" * 51, None, "10115", None)])
    assert rows_of(integrity.enum({"teams": teams})) == [
        ("teams", "enum:team_type", "2", "Support"), ("teams", "enum:team_type", "3", " IT")]
    # A decomposed umlaut counts two code points.
    long_name = "u\u0308" * 25 + "x"
    got = rows_of(integrity.type_bounds({"teams": teams.union(frame(spark, "teams", [
        (5, long_name, "HR", "101150", None)]))}))
    assert got == [("teams", "length", "4", "team_name"), ("teams", "length", "5", "postal_code"),
                   ("teams", "length", "5", "team_name")]


def test_return_quantity_compares_each_return_line_alone(spark):
    lines = frame(spark, "orderitems", [
        (100, 1, 1, 5, Decimal("1.00")), (101, 1, 2, 2, Decimal("1.00")),
        (102, 2, 3, 1, Decimal("1.00"))])
    returned = frame(spark, "returnitems", [
        (1, 100, 5, None),    # equal passes
        (2, 100, 6, None),    # one over fails
        (3, 101, -1, None),   # negative passes
        (4, 102, 1, None),    # line of another order: compared all the same, passes
        (5, 999, 50, None),   # unknown line: left to the foreign key check
        (6, 101, 2, None), (7, 101, 2, None),  # two returns of one line are not added up
    ])
    assert rows_of(integrity.return_quantity(returned, lines)) == [(2, 100, 6, 5)]


def test_rating_range(spark):
    reviews = frame(spark, "reviews", [
        (1, 1, 1, 0, None, T0, T0), (2, 1, 2, 1, None, T0, T0), (3, 1, 3, 5, None, T0, T0),
        (4, 1, 4, 6, None, T0, T0), (5, 1, 5, None, None, T0, T0)])
    assert rows_of(integrity.rating_range(reviews)) == [
        ("reviews", "rating_range", "1", "0"), ("reviews", "rating_range", "4", "6")]


def test_validate_combines_checks_without_deduplicating(spark):
    lines = frame(spark, "orderitems", [(100, 1, 1, 1, None)])
    returned = frame(spark, "returnitems", [(1, 100, 2, None), (1, 100, 2, None)])
    got = rows_of(integrity.validate({"orderitems": lines, "returnitems": returned}))
    assert ("returnitems", "return_quantity", "1|100", "2>1") in got
    assert ("returnitems", "primary_key", "1|100", "2") in got
    # unit_price is required by the model, so the null price is flagged too.
    assert ("orderitems", "not_null", "100", "unit_price") in got


def brute_force_closure(tables):
    """Fixpoint over Python sets, the obvious way."""
    keys = {
        "customer_orders": lambda r: str(r["order_id"]),
        "orderitems": lambda r: str(r["orderitem_id"]),
        "order_returns": lambda r: str(r["return_id"]),
        "returnitems": lambda r: f'{r["return_id"]}|{r["orderitem_id"]}',
    }
    rows = {n: [r.asDict() for r in df.distinct().collect()] for n, df in tables.items()}
    invalid = {}
    changed = True
    while changed:
        changed = False
        for child, column, parent, pcol in integrity.CLOSURE_REFERENCES:
            if child not in rows or parent not in rows:
                continue
            for r in rows[child]:
                v = r[column]
                if v is None:
                    continue
                parents = [p for p in rows[parent] if p[pcol] == v]
                if not parents:
                    reason = "orphan"
                elif all((parent, keys.get(parent, lambda p: None)(p)) in invalid
                         for p in parents):
                    reason = "cascade"
                else:
                    continue
                k = (child, keys[child](r))
                old = invalid.get(k)
                new = "orphan" if "orphan" in (old, reason) else reason
                if old != new:
                    invalid[k] = new
                    changed = True
    return sorted((t, k, r) for (t, k), r in invalid.items())


def test_quarantine_closure_matches_brute_force(spark):
    tables = {
        "customers": frame(spark, "customers", [(1, "a", "a", "t", "e", None, None)]),
        "employees": frame(spark, "employees", [(5, "e", "e", "t", "e", None, None, 1)]),
        "products": frame(spark, "products", [(7, "p", 1, Decimal("1.00"))]),
        "warehouses": frame(spark, "warehouses", [(3, "w", None, None)]),
        "customer_orders": frame(spark, "customer_orders", [
            (10, 1, T0, None, "Delivered", 5),
            (11, 2, T0, None, "Delivered", 5),     # unknown customer: orphan
            (11, 2, T0, None, "Delivered", 5)]),
        "orderitems": frame(spark, "orderitems", [
            (100, 10, 7, 1, None), (101, 11, 7, 1, None),   # 101 cascades from order 11
            (102, 12, 7, 1, None),                           # unknown order: orphan
            (103, 11, 8, 1, None)]),                         # orphan product wins
        "order_returns": frame(spark, "order_returns", [
            (20, 11, 3, T0, None, "Requested", None), (21, 10, 3, T0, None, "Requested", None)]),
        "returnitems": frame(spark, "returnitems", [
            (21, 101, 1, None), (21, 100, 1, None), (20, 100, 1, None)]),
    }
    got = rows_of(integrity.quarantine_closure(tables))
    assert got == brute_force_closure(tables)
    assert ("orderitems", "101", "cascade") in got
    assert ("returnitems", "21|101", "cascade") in got
    assert ("orderitems", "103", "orphan") in got


def test_collation_decides_what_is_the_same(spark):
    def frame(name, rows):
        return spark.createDataFrame(rows, model.SCHEMAS[name])

    tables = {
        "locations": frame("locations", [("ab1", "Köln", "Berlin"), ("AB1", "Köln", "berlin"), ("áb1", "x", "Bérlin")]),
        "prod_department": frame("prod_department", [(1, "Möbel"), (2, "MOBEL"), (3, "Möbel"), (4, "Pens")]),
        "warehouses": frame("warehouses", [(1, "Hub", None, "Ab1"), (2, "Yard", None, "Áb1"), (3, "Dock", None, "ab2")]),
    }

    def found(check, collation):
        return sorted((r.row_key, r.detail) for r in check(tables, collation).collect())

    no_accents = "UNICODE_CI_AI"
    assert found(integrity.primary_key, None) == []
    assert found(integrity.primary_key, no_accents) == [("AB1", "3")]
    assert found(integrity.unique, None) == [("1", "Möbel"), ("3", "Möbel")]
    assert found(integrity.unique, no_accents) == [("1", "Möbel"), ("2", "MOBEL"), ("3", "Möbel")]
    assert found(integrity.enum, None) == [("áb1", "Bérlin")]
    assert found(integrity.enum, no_accents) == []
    assert found(integrity.enum, "UTF8_BINARY") == [("AB1", "berlin"), ("áb1", "Bérlin")]
    assert found(integrity.foreign_key, None) == [("3", "ab2")]
    assert found(integrity.foreign_key, no_accents) == [("3", "ab2")]
    assert found(integrity.foreign_key, "UTF8_BINARY") == [("1", "Ab1"), ("2", "Áb1"), ("3", "ab2")]
