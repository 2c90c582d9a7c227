"""One entry point per report or job: ``job(spark, folder) -> DataFrame``.

``folder`` holds the store's extracts, one Parquet table per name.  Each entry
reads only the tables its report needs, collapses re-sent rows and returns the
report as a lazy DataFrame; nothing is computed until the caller acts on it.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens import model
from storelens.operators.dedup import one_per_key
from storelens.plans import customers as customers_plan
from storelens.plans import (
    fulfilment, integrity, loading, planning, retention, returns, reviews, sales, store)
from storelens.session import checkpoint_dir, new_work_folder
from storelens.sources.extracts import Extracts
from storelens.sources.versioned import VersionedTable

# Customer whose order is listed by default in the order line detail.
DEFAULT_DETAIL_CUSTOMER = 100001


# --- sales -----------------------------------------------------------------

def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    x = Extracts(spark, folder)
    return sales.order_totals(x.orders(), x.lines())


def monthly_performance(spark: SparkSession, folder: str) -> DataFrame:
    x = Extracts(spark, folder)
    return sales.monthly_performance(x.orders(), x.lines())


def monthly_unique_customers_approx(spark: SparkSession, folder: str) -> DataFrame:
    x = Extracts(spark, folder)
    return sales.monthly_unique_customers_approx(x.orders(), x.lines())


def department_sales(spark: SparkSession, folder: str) -> DataFrame:
    x = Extracts(spark, folder)
    return sales.department_sales(x.departments(), x.products(), x.lines())


def department_sales_live(spark: SparkSession, folder: str) -> DataFrame:
    x = Extracts(spark, folder)
    return sales.department_sales(x.departments(), x.products(), x.lines(), x.orders(),
                                  exclude_cancelled=True)


def team_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    x = Extracts(spark, folder)
    return sales.team_leaderboard(x.orders(), x.lines(), x.employees(), x.teams())


def team_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    x = Extracts(spark, folder)
    return sales.team_monthly_revenue(x.orders(), x.lines(), x.employees(), x.teams())


def employee_ranking(spark: SparkSession, folder: str) -> DataFrame:
    x = Extracts(spark, folder)
    return sales.employee_ranking(x.orders(), x.lines(), x.employees(), x.teams())


def regional_department_revenue(spark: SparkSession, folder: str) -> DataFrame:
    x = Extracts(spark, folder)
    return sales.regional_department_revenue(x.orders(), x.lines(), x.employees(),
                                             x.locations(), x.products(), x.departments())


def state_revenue(spark: SparkSession, folder: str) -> DataFrame:
    x = Extracts(spark, folder)
    return sales.state_revenue(x.orders(), x.lines(), x.employees(), x.locations(),
                               x.products(), x.departments())


def customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    x = Extracts(spark, folder)
    return sales.customer_lifetime_value(x.orders(), x.lines(), x.customers())


def monthly_department_revenue(spark: SparkSession, folder: str) -> DataFrame:
    x = Extracts(spark, folder)
    return sales.monthly_department_revenue(x.orders(), x.lines(), x.products(), x.departments())


def department_distinct_buyers_approx(spark: SparkSession, folder: str) -> DataFrame:
    x = Extracts(spark, folder)
    return sales.department_distinct_buyers_approx(x.orders(), x.lines(), x.products(),
                                                   x.departments())


def product_revenue_rank_in_department(spark: SparkSession, folder: str) -> DataFrame:
    x = Extracts(spark, folder)
    return sales.product_revenue_rank_in_department(x.orders(), x.lines(), x.products(),
                                                    x.departments())


def sales_fact_lines(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the denormalised live order lines once, partitioned by month, and
    return the written table for the revenue reports to share."""
    x = Extracts(spark, folder)
    facts = sales.sales_fact_lines(x.orders(), x.lines(), x.employees(), x.teams(),
                                   x.products(), x.departments())
    out = out or new_work_folder(spark, "sales-fact-lines")
    facts.write.mode("overwrite").partitionBy("sales_month").parquet(out)
    return spark.read.schema(facts.schema).parquet(out).select(*facts.columns)


def multi_product_orders(spark: SparkSession, folder: str) -> DataFrame:
    x = Extracts(spark, folder)
    return sales.multi_product_orders(x.orders(), x.lines(), x.customers())


def order_line_detail(spark: SparkSession, folder: str,
                      customer_id: int = DEFAULT_DETAIL_CUSTOMER,
                      order_id: int | None = None) -> DataFrame:
    """Lines of one customer's order; by default the customer's first multi-line order.

    The default order is found by a scalar subquery that Spark runs once
    before the main plan, so no id passes through the Python driver.
    """
    x = Extracts(spark, folder)
    orders, lines = x.orders(), x.lines()
    chosen = (order_id if order_id is not None
              else sales.first_multi_line_order(orders, lines, customer_id).scalar())
    return sales.order_line_detail(orders, lines, x.customers(), customer_id, chosen)


def line_price_deviation(spark: SparkSession, folder: str) -> DataFrame:
    x = Extracts(spark, folder)
    return sales.line_price_deviation(x.lines(), x.products())


def orders_without_lines(spark: SparkSession, folder: str) -> DataFrame:
    x = Extracts(spark, folder)
    return sales.orders_without_lines(x.orders(), x.raw("orderitems"))


def report_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Total revenue of each revenue report, plus the revenue of cancelled lines."""
    x = Extracts(spark, folder)
    return sales.report_reconciliation(x.orders(), x.lines(), x.products(), x.departments(),
                                       x.employees(), x.teams(), x.locations())


# --- fulfilment ------------------------------------------------------------

# Shipment columns read by the delivery-time reports.
_ROUTE = ("order_id", "warehouse_id", "created_at", "delivered_at")
_DELIVERY = ("warehouse_id", "created_at", "delivered_at")

def days_to_deliver(spark: SparkSession, folder: str,
                    shipment_ids: DataFrame | None = None) -> DataFrame:
    x = Extracts(spark, folder)
    return fulfilment.days_to_deliver(x.current_shipments("created_at", "delivered_at"),
                                      shipment_ids)


def warehouse_report(spark: SparkSession, folder: str) -> DataFrame:
    x = Extracts(spark, folder)
    return fulfilment.warehouse_report(x.orders(), x.current_shipments(*_ROUTE), x.warehouses(),
                                       x.locations())


def warehouse_delivery_outliers(spark: SparkSession, folder: str) -> DataFrame:
    x = Extracts(spark, folder)
    return fulfilment.warehouse_delivery_outliers(x.orders(), x.current_shipments(*_ROUTE),
                                                  x.warehouses(), x.locations())


def delivery_days_by_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    x = Extracts(spark, folder)
    return fulfilment.delivery_days_by_warehouse(x.current_shipments(*_DELIVERY), x.warehouses())


def delivery_days_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    x = Extracts(spark, folder)
    return fulfilment.delivery_days_quantiles_approx(x.current_shipments(*_DELIVERY),
                                                     x.warehouses())


def order_shipment_status_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    x = Extracts(spark, folder)
    return fulfilment.order_shipment_status_mismatch(
        x.orders(), x.current_shipments("order_id", "current_status"))


def shipments_before_order(spark: SparkSession, folder: str) -> DataFrame:
    x = Extracts(spark, folder)
    return fulfilment.shipments_before_order(x.orders(),
                                             x.current_shipments("order_id", "created_at"))


def low_stock(spark: SparkSession, folder: str) -> DataFrame:
    x = Extracts(spark, folder)
    return fulfilment.low_stock(x.stock(), x.products(), x.warehouses())


def open_shipments_by_day(spark: SparkSession, folder: str) -> DataFrame:
    x = Extracts(spark, folder)
    return fulfilment.open_shipments_by_day(x.current_shipments(
        "warehouse_id", "current_status", "created_at", "delivered_at"), x.warehouses())


def stock_transfer_plan(spark: SparkSession, folder: str) -> DataFrame:
    x = Extracts(spark, folder)
    return fulfilment.stock_transfers(x.stock(), x.products(), x.warehouses())


# --- returns ---------------------------------------------------------------

def high_value_returns(spark: SparkSession, folder: str) -> DataFrame:
    x = Extracts(spark, folder)
    return returns.high_value_returns(x.returns(), x.return_lines())


def refund_vs_returned_value(spark: SparkSession, folder: str) -> DataFrame:
    x = Extracts(spark, folder)
    return returns.refund_vs_returned_value(x.returns(), x.return_lines(), x.lines())


def returns_without_items(spark: SparkSession, folder: str) -> DataFrame:
    x = Extracts(spark, folder)
    return returns.returns_without_items(x.returns(), x.raw("returnitems"))


def warehouse_return_volume(spark: SparkSession, folder: str) -> DataFrame:
    x = Extracts(spark, folder)
    return returns.warehouse_return_volume(x.returns(), x.return_lines(), x.warehouses())


def return_reason_summary(spark: SparkSession, folder: str) -> DataFrame:
    x = Extracts(spark, folder)
    return returns.return_reason_summary(x.return_lines())


def return_rate_by_product(spark: SparkSession, folder: str) -> DataFrame:
    x = Extracts(spark, folder)
    return returns.return_rate_by_product(x.orders(), x.lines(), x.return_lines(), x.products())


def return_rate_by_department(spark: SparkSession, folder: str) -> DataFrame:
    x = Extracts(spark, folder)
    return returns.return_rate_by_department(x.orders(), x.lines(), x.return_lines(),
                                             x.products(), x.departments())


# --- integrity -------------------------------------------------------------

def store_tables(spark: SparkSession, folder: str,
                 names: list[str] | None = None, keep_misfits: bool = False) -> dict[str, DataFrame]:
    """The store's extract tables, as given (copies included), by name."""
    x = Extracts(spark, folder, keep_misfits=keep_misfits)
    return {n: x.raw(n) for n in (names or model.STORE_TABLES)}


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.not_null(store_tables(spark, folder))


def check_primary_key(spark: SparkSession, folder: str, collation: str | None = None) -> DataFrame:
    return integrity.primary_key(store_tables(spark, folder), collation)


def check_unique(spark: SparkSession, folder: str, collation: str | None = None) -> DataFrame:
    return integrity.unique(store_tables(spark, folder, [
        "customers", "employees", "warehouses", "teams", "prod_department", "orderitems",
        "order_returns"]), collation)


def check_foreign_key(spark: SparkSession, folder: str, collation: str | None = None) -> DataFrame:
    return integrity.foreign_key(store_tables(spark, folder), collation)


def check_enum(spark: SparkSession, folder: str, collation: str | None = None) -> DataFrame:
    return integrity.enum(store_tables(spark, folder, ["locations", "teams"]), collation)


def check_rating_range(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.rating_range(Extracts(spark, folder).raw("reviews").dropDuplicates(["review_id"]))


def check_type_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.type_bounds(store_tables(spark, folder, [
        n for n in model.STORE_TABLES if n != "orderitems"]))


def check_return_quantity(spark: SparkSession, folder: str) -> DataFrame:
    x = Extracts(spark, folder)
    return integrity.return_quantity(x.return_lines(),
                                     x.raw("orderitems").dropDuplicates(["orderitem_id"]))


def validate_store(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Run every check and write one combined violations table; returns it read back."""
    out = out or new_work_folder(spark, "violations")
    integrity.validate(store_tables(spark, folder)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def validate_stock_payments_reviews(spark: SparkSession, folder: str,
                                    out: str | None = None) -> DataFrame:
    """Every broken rule of stock, payments and reviews; written, then read back."""
    out = out or new_work_folder(spark, "stock-violations")
    checked = store_tables(spark, folder, ["inventory", "payments", "reviews"])
    parents = store_tables(spark, folder, ["products", "warehouses", "customers", "customer_orders"])
    found = [integrity.not_null(checked), integrity.primary_key(checked), integrity.unique(checked),
             integrity.foreign_key(checked | parents).where(F.col("table_name").isin(*checked)),
             integrity.type_bounds(checked), integrity.rating_range(checked["reviews"]).distinct()]
    reduce(DataFrame.unionByName, found).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def referential_quarantine_closure(spark: SparkSession, folder: str,
                                   out: str | None = None) -> DataFrame:
    """Rows to quarantine for missing or quarantined parents; written, then read back."""
    out = out or new_work_folder(spark, "quarantine-closure")
    tables = store_tables(spark, folder, [
        "customers", "employees", "warehouses", "products", "customer_orders", "orderitems",
        "shipments", "order_returns", "returnitems"])
    integrity.quarantine_closure(tables).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def customer_account_merge(spark: SparkSession, folder: str) -> DataFrame:
    return customers_plan.merge_accounts(Extracts(spark, folder).customers())


def payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    x = Extracts(spark, folder)
    return sales.payment_reconciliation(x.orders(), x.lines(), x.raw("payments"))


def product_rating_summary(spark: SparkSession, folder: str) -> DataFrame:
    x = Extracts(spark, folder)
    return sales.product_rating_summary(x.raw("reviews"), x.products(), x.departments())


def complaint_words(spark: SparkSession, folder: str) -> DataFrame:
    x = Extracts(spark, folder)
    return reviews.complaint_words(one_per_key(x.raw("reviews"), ["review_id"]), x.products(), x.departments())


def customer_reorder_scores(spark: SparkSession, folder: str, as_of: datetime = datetime(2025, 12, 1),
                            days: int = 90) -> DataFrame:
    x = Extracts(spark, folder)
    return retention.reorder_scores(x.orders(), x.lines(), as_of, days)


def customer_email_groups(spark: SparkSession, folder: str) -> DataFrame:
    x = Extracts(spark, folder)
    return customers_plan.email_groups(x.customers())


# --- loading ---------------------------------------------------------------

def load_customers(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    x = Extracts(spark, folder, keep_misfits=True)
    return loading.load_customers(x.raw("customers"), x.locations(),
                                  out or new_work_folder(spark, "load-customers"))


def load_orders(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    x = Extracts(spark, folder, keep_misfits=True)
    return loading.load_orders(x.raw("customer_orders"), x.raw("customers"), x.employees(),
                               out or new_work_folder(spark, "load-orders"))


def load_orderitems(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    x = Extracts(spark, folder, keep_misfits=True)
    return loading.load_orderitems(x.raw("orderitems"), x.raw("customer_orders"), x.products(),
                                   out or new_work_folder(spark, "load-orderitems"))


def load_returns(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    x = Extracts(spark, folder, keep_misfits=True)
    return loading.load_returns(x.raw("order_returns"), x.raw("customer_orders"), x.warehouses(),
                                out or new_work_folder(spark, "load-returns"))


def load_reference_tables(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return loading.load_reference_tables(store_tables(spark, folder, loading.REFERENCE_TABLES, True),
                                         out or new_work_folder(spark, "load-reference"))


def load_payments(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    x = Extracts(spark, folder, keep_misfits=True)
    return loading.load_payments(x.raw("payments"), x.raw("customer_orders"),
                                 out or new_work_folder(spark, "load-payments"))


def load_store(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load all fifteen extracts in one run; returns the counts per model table."""
    return loading.load_store(store_tables(spark, folder, loading.LOAD_ORDER, True),
                              out or new_work_folder(spark, "load-store"))


def load_text_extracts(spark: SparkSession, folder: str, names: Sequence[str], out: str | None = None) -> DataFrame:
    """Load the extracts ``names`` that arrive as text; returns the texts that don't fit."""
    tables = {name: spark.read.parquet(f"{folder}/{name}.parquet") for name in names}
    return loading.load_texts(tables, out or new_work_folder(spark, "load-texts"))


def load_shipments(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Merge the shipment feed into the current shipments stored at ``table``.

    The merged table replaces the stored one in one step, and the next run starts
    from it.  A stop leaves the old table, and running again loses and doubles
    nothing.  By default a new table is made.
    """
    feed = Extracts(spark, folder).raw("shipments")
    stored = VersionedTable(spark, table or new_work_folder(spark, "shipments"))
    return stored.update(lambda current: loading.merge_shipments(current, feed))


def set_delivery_times(spark: SparkSession, changes: DataFrame, table: str) -> DataFrame:
    """Set ``delivered_at`` of the shipments stored at ``table`` as ``changes``
    (shipment_id, delivered_at) say; returns the stored table after the update."""
    return VersionedTable(spark, table).update(
        lambda stored: store.update_by_key(stored, changes, "shipment_id"))


# --- store maintenance -----------------------------------------------------

def create_store_tables(spark: SparkSession, folder: str, namespace: str = "store",
                        location: str | None = None) -> DataFrame:
    """Create the namespace and the twelve typed model tables from the extracts."""
    return store.create_store_tables(spark, store_tables(spark, folder), namespace,
                                     location or new_work_folder(spark, "store"))


REPORT_VIEW_TABLES = ["customer_orders", "orderitems", "prod_department", "products", "employees",
                      "teams", "warehouses", "inventory"]


def publish_report_views(spark: SparkSession, folder: str) -> DataFrame:
    """Register the four report views and read the monthly view back.

    The views stand over catalog tables, so each shows rows that arrive later.
    """
    x = Extracts(spark, folder, store.catalog_tables(spark, folder, REPORT_VIEW_TABLES))
    store.publish_views({
        "view_department_sales": sales.department_sales(x.departments(), x.products(), x.lines()),
        "view_monthly_performance": sales.monthly_performance(x.orders(), x.lines()),
        "view_low_stock_tracker": fulfilment.low_stock(x.stock(), x.products(), x.warehouses()),
        "view_teams_leaderboard": sales.team_leaderboard(x.orders(), x.lines(), x.employees(), x.teams()),
    })
    return spark.table("view_monthly_performance")


NIGHTLY_REPORTS = [
    department_sales, monthly_performance, low_stock, team_leaderboard, employee_ranking, high_value_returns,
    regional_department_revenue, customer_lifetime_value, days_to_deliver, warehouse_report,
    warehouse_delivery_outliers, multi_product_orders, order_line_detail]


def nightly_report_run(spark: SparkSession, folder: str, out: str | None = None,
                       run_date: date | None = None) -> DataFrame:
    """Compute every report into its own folder under ``out``; a rerun resumes.

    By default all runs of one day over the same files share a folder, so that
    reports are computed again once an extract has changed.
    """
    if out is None:
        files = store.files_fingerprint(spark, [f"{folder}/{name}.parquet" for name in model.SCHEMAS])
        out = f"{checkpoint_dir(spark)}/storelens/nightly/{run_date or date.today()}/{files}"
    return store.run_reports(
        spark, {report.__name__: partial(report, spark, folder) for report in NIGHTLY_REPORTS}, out)


def incremental_monthly_performance_refresh(spark: SparkSession, folder: str, table: str,
                                            new_orders: DataFrame, batch: str | None = None) -> DataFrame:
    """Add ``new_orders`` to the monthly counters stored at ``table``; returns the report."""
    lines = Extracts(spark, folder).lines().join(new_orders.select("order_id").distinct(), "order_id", "left_semi")
    return store.refresh_monthly(VersionedTable(spark, table), new_orders, lines, batch)


# --- further reports -------------------------------------------------------

def shipment_status_by_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    x = Extracts(spark, folder)
    return fulfilment.shipment_status_by_warehouse(
        x.current_shipments("warehouse_id", "current_status"), x.warehouses())


def team_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    x = Extracts(spark, folder)
    return sales.team_revenue_share(x.orders(), x.lines(), x.employees(), x.teams())


def customer_rfm_segments(spark: SparkSession, folder: str) -> DataFrame:
    x = Extracts(spark, folder)
    return customers_plan.rfm_segments(sales.live_order_totals(x.orders(), x.lines()), x.customers())


def shipment_status_funnel(spark: SparkSession, folder: str, days: int = 4) -> DataFrame:
    x = Extracts(spark, folder)
    return fulfilment.shipment_status_funnel(
        x.shipment_versions(), x.current_shipments("warehouse_id", "current_status", "created_at"),
        x.warehouses(), days)


def order_journey(spark: SparkSession, folder: str) -> DataFrame:
    x = Extracts(spark, folder)
    return planning.order_journey(x.orders(), x.lines(), x.raw("payments"),
                                  x.current_shipments("order_id", "delivered_at"), x.returns(), x.return_lines())


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    x = Extracts(spark, folder)
    return planning.cohort_retention(x.orders(), x.lines())


def products_bought_together(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    x = Extracts(spark, folder)
    return planning.bought_together(x.orders(), x.raw("orderitems"), x.products(), k)


def stock_cover_days(spark: SparkSession, folder: str, days: int = 90) -> DataFrame:
    x = Extracts(spark, folder)
    return planning.stock_cover(x.raw("inventory"), x.products(), x.orders(), x.lines(), days)


def product_demand_forecast(spark: SparkSession, folder: str, days: int = 30) -> DataFrame:
    x = Extracts(spark, folder)
    return planning.demand_forecast(x.orders(), x.lines(), x.products(), x.raw("inventory"), days)
