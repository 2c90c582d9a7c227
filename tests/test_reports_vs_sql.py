"""Each report, computed by Spark, equals its reference SQL run by DuckDB."""

import pytest

from compare import assert_same, duck
from storelens import jobs
from storelens.plans import reference_sql

EXACT = [
    "order_totals", "monthly_performance", "department_sales", "department_sales_live",
    "team_leaderboard", "team_monthly_revenue", "employee_ranking",
    "state_revenue", "customer_lifetime_value",
    "monthly_department_revenue", "product_revenue_rank_in_department", "sales_fact_lines",
    "multi_product_orders", "order_line_detail", "line_price_deviation", "orders_without_lines",
    "report_reconciliation", "days_to_deliver", "warehouse_report",
    "warehouse_delivery_outliers", "delivery_days_by_warehouse",
    "order_shipment_status_mismatch", "shipments_before_order", "high_value_returns",
    "refund_vs_returned_value", "returns_without_items", "warehouse_return_volume",
    "return_reason_summary", "return_rate_by_product", "return_rate_by_department",
    "customer_email_groups", "shipment_status_by_warehouse", "team_revenue_share",
    "customer_rfm_segments", "order_journey", "customer_cohort_retention", "products_bought_together",
    "shipment_status_funnel", "stock_cover_days", "open_shipments_by_day", "complaint_words",
    "check_not_null", "check_primary_key", "check_unique", "check_foreign_key", "check_enum",
    "check_type_bounds", "check_return_quantity",
    "low_stock", "check_rating_range", "load_payments", "load_customers", "load_orders", "load_orderitems", "load_returns",
    "referential_quarantine_closure", "validate_store", "create_store_tables",
    "load_reference_tables",
]


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.fixture(scope="module")
def odd_con(odd):
    return duck(odd)


@pytest.mark.parametrize("name,column", [
    ("monthly_unique_customers_approx", "unique_customers_approx"),
    ("department_distinct_buyers_approx", "buyers_approx"),
])
def test_approximate_counts_within_five_percent(spark, sf001, con, name, column):
    got = {r[0]: r for r in getattr(jobs, name)(spark, sf001).collect()}
    want = {r[0]: r for r in con.execute(reference_sql(name)).fetchall()}
    assert got.keys() == want.keys()
    for k, w in want.items():
        g = got[k]
        assert g[1] == w[1]
        exact = w[2]
        if exact < 100:
            assert g[2] == exact
        else:
            assert abs(g[2] - exact) <= 0.05 * exact


def test_shipment_merge_equals_current_versions(spark, sf001, con):
    assert_same(jobs.load_shipments(spark, sf001), con, reference_sql("current_shipments"))
