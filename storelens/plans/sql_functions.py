"""Delivery reports as SQL functions, for callers who work in Spark SQL.

``register_sql_functions`` publishes the delivery plans as two views and defines
functions that select from them, for the current session:

* ``days_to_deliver(shipment_id)``: calendar days to delivery, null when the
  shipment is undelivered or unknown;
* ``warehouse_report(low, high)``: shipments of delivered orders that took under
  ``low`` or over ``high`` days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.plans import fulfilment
from storelens.plans.store import publish_views

FUNCTIONS = {
    "days_to_deliver": """(id BIGINT) RETURNS INT
        RETURN (SELECT max(days_to_deliver) FROM shipment_days WHERE shipment_id = id)""",
    "warehouse_report": """(low INT DEFAULT 2, high INT DEFAULT 4)
        RETURNS TABLE (order_id BIGINT, warehouse_name STRING, city STRING, days_in_transit INT)
        RETURN SELECT order_id, warehouse_name, city, days FROM delivered_order_days
               WHERE days NOT BETWEEN low AND high""",
}


def register_sql_functions(spark: SparkSession, orders: DataFrame, current: DataFrame,
                           warehouses: DataFrame, locations: DataFrame) -> list[str]:
    """Define the functions; ``current`` holds each shipment's current version."""
    publish_views({
        "shipment_days": fulfilment.days_to_deliver(current),
        "delivered_order_days": fulfilment.delivered_order_days(orders, current, warehouses, locations)})
    for name, body in FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{body}")
    return list(FUNCTIONS)
