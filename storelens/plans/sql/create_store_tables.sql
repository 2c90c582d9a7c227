-- One row per created model table with its rows (copies included) and columns.
SELECT 'locations' AS table_name, COUNT(*) AS row_count, 3 AS column_count FROM locations
UNION ALL
SELECT 'prod_department' AS table_name, COUNT(*) AS row_count, 2 AS column_count FROM prod_department
UNION ALL
SELECT 'products' AS table_name, COUNT(*) AS row_count, 4 AS column_count FROM products
UNION ALL
SELECT 'warehouses' AS table_name, COUNT(*) AS row_count, 4 AS column_count FROM warehouses
UNION ALL
SELECT 'teams' AS table_name, COUNT(*) AS row_count, 5 AS column_count FROM teams
UNION ALL
SELECT 'employees' AS table_name, COUNT(*) AS row_count, 8 AS column_count FROM employees
UNION ALL
SELECT 'customers' AS table_name, COUNT(*) AS row_count, 7 AS column_count FROM customers
UNION ALL
SELECT 'orders' AS table_name, COUNT(*) AS row_count, 6 AS column_count FROM customer_orders
UNION ALL
SELECT 'orderitems' AS table_name, COUNT(*) AS row_count, 5 AS column_count FROM orderitems
UNION ALL
SELECT 'shipments' AS table_name, COUNT(*) AS row_count, 7 AS column_count FROM shipments
UNION ALL
SELECT 'returns' AS table_name, COUNT(*) AS row_count, 7 AS column_count FROM order_returns
UNION ALL
SELECT 'returnitems' AS table_name, COUNT(*) AS row_count, 4 AS column_count FROM returnitems
