"""storelens: retail order, stock, fulfilment and returns analytics on Spark.

The package models a retailer's store as typed tables (locations, departments,
products, warehouses, teams, employees, customers, orders, order lines,
shipments, returns and return lines), loads raw extracts into that model while
quarantining rows that break its rules, runs distributed integrity checks and
computes sales, fulfilment and returns reports.  Every job is a Spark
DataFrame plan, so the same code runs on a laptop and on a large cluster.

Layout:

* ``sources``    -- reading extracts from a folder, one lazy DataFrame per table.
* ``functions``  -- column expressions shared by the reports (live orders,
                    revenue, calendar days, row keys, text normalisation).
* ``operators``  -- reusable DataFrame operators (collapsing re-sent rows,
                    latest version per key, ranks, connected components).
* ``plans``      -- the reports, checks and loaders, DataFrame in, DataFrame out.
* ``streaming``  -- Structured Streaming jobs over the order and shipment feeds.
* ``jobs``       -- one ``(spark, folder)`` entry point per report or job.
"""

__version__ = "0.1.0"
