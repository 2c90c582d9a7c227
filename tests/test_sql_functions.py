"""The SQL functions agree with the DataFrame reports."""

from storelens import jobs
from storelens.plans.sql_functions import register_sql_functions
from storelens.sources.extracts import Extracts


def test_sql_functions_match_reports(spark, sf0001):
    x = Extracts(spark, sf0001)
    x.raw("shipments").createOrReplaceTempView("shipments")
    register_sql_functions(spark, x.orders(), x.current_shipments(), x.warehouses(), x.locations())
    days = spark.sql("SELECT shipment_id, days_to_deliver(shipment_id) AS d "
                     "FROM (SELECT DISTINCT shipment_id FROM shipments) "
                     "UNION ALL SELECT -1, days_to_deliver(-1)")
    want = dict(jobs.days_to_deliver(spark, sf0001).collect())
    got = dict(days.collect())
    assert got.pop(-1) is None
    assert got == want
    report = sorted(map(tuple, spark.sql("SELECT * FROM warehouse_report()").collect()))
    assert report == sorted(map(tuple, jobs.warehouse_report(spark, sf0001).collect()))
    wide = spark.sql("SELECT * FROM warehouse_report(1, 6)").collect()
    assert all(r["days_in_transit"] < 1 or r["days_in_transit"] > 6 for r in wide)
