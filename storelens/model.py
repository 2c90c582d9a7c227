"""The store's data model: table names, keys, required columns, text lengths,
value lists and references.

Rules are plain data so that the integrity checks and loaders can be driven
by them rather than hand-written per table.  Extract tables keep the names
they arrive under (``customer_orders``, ``order_returns``); the model names
them ``orders`` and ``returns`` when they are written as store tables.
"""

from __future__ import annotations

from pyspark.sql import types as T

ID = T.LongType()
INT = T.IntegerType()
TEXT = T.StringType()
MONEY = T.DecimalType(18, 2)
TIME = T.TimestampNTZType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


# Column names and types of each extract, in stored order.
SCHEMAS: dict[str, T.StructType] = {
    "locations": _schema(("postal_code", TEXT), ("city", TEXT), ("state", TEXT)),
    "prod_department": _schema(("department_id", ID), ("department_name", TEXT)),
    "products": _schema(
        ("product_id", ID), ("product_name", TEXT), ("department_id", ID), ("unit_price", MONEY)
    ),
    "warehouses": _schema(
        ("warehouse_id", ID), ("warehouse_name", TEXT), ("address", TEXT), ("postal_code", TEXT)
    ),
    "teams": _schema(
        ("team_id", ID), ("team_name", TEXT), ("team_type", TEXT), ("postal_code", TEXT),
        ("warehouse_id", ID),
    ),
    "employees": _schema(
        ("employee_id", ID), ("first_name", TEXT), ("last_name", TEXT), ("telephone", TEXT),
        ("email", TEXT), ("address", TEXT), ("postal_code", TEXT), ("team_id", ID),
    ),
    "customers": _schema(
        ("customer_id", ID), ("first_name", TEXT), ("last_name", TEXT), ("telephone", TEXT),
        ("email", TEXT), ("address", TEXT), ("postal_code", TEXT),
    ),
    "customer_orders": _schema(
        ("order_id", ID), ("customer_id", ID), ("created_at", TIME), ("updated_at", TIME),
        ("current_status", TEXT), ("employee_id", ID),
    ),
    "orderitems": _schema(
        ("orderitem_id", ID), ("order_id", ID), ("product_id", ID), ("quantity", INT),
        ("unit_price", MONEY),
    ),
    "shipments": _schema(
        ("shipment_id", ID), ("order_id", ID), ("warehouse_id", ID), ("current_status", TEXT),
        ("created_at", TIME), ("updated_at", TIME), ("delivered_at", TIME),
    ),
    "order_returns": _schema(
        ("return_id", ID), ("order_id", ID), ("warehouse_id", ID), ("created_at", TIME),
        ("updated_at", TIME), ("return_status", TEXT), ("refund_amount", MONEY),
    ),
    "returnitems": _schema(
        ("return_id", ID), ("orderitem_id", ID), ("quantity", INT), ("reason", TEXT)
    ),
    "inventory": _schema(
        ("product_id", ID), ("warehouse_id", ID), ("quantity_on_hand", INT),
        ("reorder_threshold", INT), ("updated_at", TIME),
    ),
    "payments": _schema(
        ("payment_id", ID), ("order_id", ID), ("payment_method", TEXT), ("created_at", TIME),
        ("updated_at", TIME), ("amount", MONEY), ("current_status", TEXT),
    ),
    "reviews": _schema(
        ("review_id", ID), ("customer_id", ID), ("product_id", ID), ("rating", INT),
        ("review_comment", TEXT), ("created_at", TIME), ("updated_at", TIME),
    ),
}

# The twelve extracts the store is loaded from, parents before children.
STORE_TABLES = [
    "locations", "prod_department", "products", "warehouses", "teams", "employees",
    "customers", "customer_orders", "orderitems", "shipments", "order_returns", "returnitems",
]

# Name each extract takes as a model table.
MODEL_NAME = {"customer_orders": "orders", "order_returns": "returns"}

# Primary key of each table; a table's first column unless stated.
PRIMARY_KEY: dict[str, list[str]] = {
    name: [SCHEMAS[name].fieldNames()[0]] for name in SCHEMAS
}
PRIMARY_KEY["shipments"] = ["shipment_id", "updated_at"]
PRIMARY_KEY["returnitems"] = ["return_id", "orderitem_id"]
PRIMARY_KEY["inventory"] = ["product_id", "warehouse_id"]

# Columns that may hold null; every other column is required.
OPTIONAL: dict[str, set[str]] = {
    "customers": {"address", "postal_code"},
    "warehouses": {"address", "postal_code"},
    "employees": {"address", "postal_code"},
    "teams": {"warehouse_id"},
    "customer_orders": {"updated_at"},
    "shipments": {"updated_at", "delivered_at"},
    "order_returns": {"updated_at", "refund_amount"},
    "returnitems": {"reason"},
    "inventory": {"updated_at"},
    "payments": {"updated_at"},
    "reviews": {"review_comment"},
}


def required_columns(table: str) -> list[str]:
    """Columns of ``table`` that the model declares NOT NULL."""
    optional = OPTIONAL.get(table, set())
    return [c for c in SCHEMAS[table].fieldNames() if c not in optional]


# Declared maximum text length, in characters, by column name.
TEXT_LENGTH = {
    "postal_code": 5,
    "city": 50,
    "department_name": 50,
    "team_name": 50,
    "telephone": 50,
    "current_status": 50,
    "return_status": 50,
    "payment_method": 50,
    "first_name": 100,
    "last_name": 100,
    "warehouse_name": 100,
    "product_name": 100,
    "email": 75,
    "address": 200,
    "reason": 200,
}


def bounded_text_columns(table: str) -> list[tuple[str, int]]:
    """(column, max length) for every text column of ``table`` with a declared length."""
    return [
        (f.name, TEXT_LENGTH[f.name])
        for f in SCHEMAS[table].fields
        if isinstance(f.dataType, T.StringType) and f.name in TEXT_LENGTH
    ]


# Fixed value lists of the model.
STATES = ["Berlin", "Hamburg", "Brandenburg"]
TEAM_TYPES = ["Sales", "HR", "IT", "Logistics"]
ORDER_STATUSES = ["Pending", "Shipped", "Delivered", "Cancelled"]
PAYMENT_STATUSES = ["Unpaid", "Paid", "Refunded"]
SHIPMENT_STATUSES = ["In Warehouse", "Picked", "In Transit", "Delivered", "Returned"]
RETURN_STATUSES = ["Requested", "Received", "Inspected", "Refunded", "Rejected"]

# (table, column, allowed values) checked as enumerations.
ENUMS = [
    ("locations", "state", STATES),
    ("teams", "team_type", TEAM_TYPES),
]

# Alternate (unique) keys of the model.
UNIQUE_KEYS: list[tuple[str, list[str]]] = [
    ("customers", ["telephone"]),
    ("customers", ["email"]),
    ("employees", ["telephone"]),
    ("employees", ["email"]),
    ("warehouses", ["warehouse_name"]),
    ("teams", ["team_name"]),
    ("prod_department", ["department_name"]),
    ("orderitems", ["order_id", "product_id"]),
    ("order_returns", ["order_id"]),
    ("reviews", ["customer_id", "product_id"]),
]

# References: (child table, child column, parent table, parent column).
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("customers", "postal_code", "locations", "postal_code"),
    ("employees", "postal_code", "locations", "postal_code"),
    ("warehouses", "postal_code", "locations", "postal_code"),
    ("teams", "postal_code", "locations", "postal_code"),
    ("teams", "warehouse_id", "warehouses", "warehouse_id"),
    ("employees", "team_id", "teams", "team_id"),
    ("products", "department_id", "prod_department", "department_id"),
    ("customer_orders", "customer_id", "customers", "customer_id"),
    ("customer_orders", "employee_id", "employees", "employee_id"),
    ("orderitems", "order_id", "customer_orders", "order_id"),
    ("orderitems", "product_id", "products", "product_id"),
    ("shipments", "order_id", "customer_orders", "order_id"),
    ("shipments", "warehouse_id", "warehouses", "warehouse_id"),
    ("order_returns", "order_id", "customer_orders", "order_id"),
    ("order_returns", "warehouse_id", "warehouses", "warehouse_id"),
    ("returnitems", "return_id", "order_returns", "return_id"),
    ("returnitems", "orderitem_id", "orderitems", "orderitem_id"),
    ("inventory", "product_id", "products", "product_id"),
    ("inventory", "warehouse_id", "warehouses", "warehouse_id"),
    ("payments", "order_id", "customer_orders", "order_id"),
    ("reviews", "product_id", "products", "product_id"),
    ("reviews", "customer_id", "customers", "customer_id"),
]

# Status columns that point at a fixed status list rather than a table.
STATUS_REFERENCES: list[tuple[str, str, list[str]]] = [
    ("customer_orders", "current_status", ORDER_STATUSES),
    ("shipments", "current_status", SHIPMENT_STATUSES),
    ("order_returns", "return_status", RETURN_STATUSES),
    ("payments", "current_status", PAYMENT_STATUSES),
]
