"""Physical plans of the reports: no Cartesian products or nested-loop joins, no
row-at-a-time Python, and scans that read only the columns a report needs."""

import contextlib
import io

import pytest

from storelens import jobs
from storelens.operators.keyed import KeyedTable
from storelens.plans import integrity

REPORTS = [
    "order_totals", "monthly_performance", "department_sales", "department_sales_live",
    "team_leaderboard", "team_monthly_revenue", "employee_ranking",
    "regional_department_revenue", "state_revenue", "customer_lifetime_value",
    "monthly_department_revenue", "product_revenue_rank_in_department",
    "multi_product_orders", "order_line_detail", "line_price_deviation", "orders_without_lines",
    "days_to_deliver", "warehouse_report", "delivery_days_by_warehouse",
    "delivery_days_quantiles_approx", "order_shipment_status_mismatch",
    "shipments_before_order", "high_value_returns", "refund_vs_returned_value",
    "returns_without_items", "warehouse_return_volume", "return_rate_by_product",
    "return_rate_by_department", "check_foreign_key", "check_unique", "check_primary_key",
    "check_not_null", "customer_email_groups", "customer_rfm_segments",
]


def plan_text(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", REPORTS)
def test_plan_has_no_pairing_join_or_python(spark, sf0001, name):
    text = plan_text(getattr(jobs, name)(spark, sf0001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                "ArrowEvalPython"):
        assert bad not in text, bad


def test_scans_read_only_needed_columns(spark, sf0001):
    text = plan_text(jobs.days_to_deliver(spark, sf0001))
    assert "ReadSchema: struct<shipment_id:bigint,created_at:timestamp_ntz,updated_at:" \
           "timestamp_ntz,delivered_at:timestamp_ntz>" in text
    text = plan_text(jobs.monthly_performance(spark, sf0001))
    assert "ReadSchema: struct<order_id:bigint,customer_id:bigint,created_at:timestamp_ntz," \
           "current_status:string>" in text
    assert "ReadSchema: struct<orderitem_id:bigint,order_id:bigint,quantity:int," \
           "unit_price:decimal(18,2)>" in text
    assert "PushedFilters: [IsNotNull(current_status)" in text


def test_stream_lookup_scans_the_static_table_without_shuffling_it(spark, sf0001):
    table = KeyedTable.write(spark.read.parquet(f"{sf0001}/orderitems.parquet"), "orderitem_id")
    batch = spark.createDataFrame([(1, 3), (2, 5), (2, 5)], "orderitem_id bigint, quantity int")
    text = plan_text(table.lookup(batch))
    assert "BroadcastHashJoin" in text and "LeftSemi" in text
    assert "Exchange hashpartitioning" not in text


def test_references_are_found_in_two_scans(spark, sf0001):
    text = plan_text(integrity._table_references(jobs.store_tables(spark, sf0001)))
    for table in ("customers", "customer_orders", "orderitems", "shipments"):
        assert text.count(f"/{table}.parquet") == 2, table
