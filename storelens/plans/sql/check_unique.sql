-- Rows whose alternate key is shared with a row of another first-column value.
SELECT DISTINCT * FROM (
SELECT 'customers' AS table_name, 'unique:telephone' AS rule, CAST(customer_id AS VARCHAR) AS row_key, CAST(telephone AS VARCHAR) AS detail FROM (SELECT DISTINCT * FROM customers) r WHERE telephone IS NOT NULL AND (lower(telephone)) IN (SELECT (lower(telephone)) FROM (SELECT DISTINCT customer_id, telephone FROM customers) WHERE telephone IS NOT NULL GROUP BY lower(telephone) HAVING COUNT(DISTINCT customer_id) >= 2)
UNION ALL
SELECT 'customers' AS table_name, 'unique:email' AS rule, CAST(customer_id AS VARCHAR) AS row_key, CAST(email AS VARCHAR) AS detail FROM (SELECT DISTINCT * FROM customers) r WHERE email IS NOT NULL AND (lower(email)) IN (SELECT (lower(email)) FROM (SELECT DISTINCT customer_id, email FROM customers) WHERE email IS NOT NULL GROUP BY lower(email) HAVING COUNT(DISTINCT customer_id) >= 2)
UNION ALL
SELECT 'employees' AS table_name, 'unique:telephone' AS rule, CAST(employee_id AS VARCHAR) AS row_key, CAST(telephone AS VARCHAR) AS detail FROM (SELECT DISTINCT * FROM employees) r WHERE telephone IS NOT NULL AND (lower(telephone)) IN (SELECT (lower(telephone)) FROM (SELECT DISTINCT employee_id, telephone FROM employees) WHERE telephone IS NOT NULL GROUP BY lower(telephone) HAVING COUNT(DISTINCT employee_id) >= 2)
UNION ALL
SELECT 'employees' AS table_name, 'unique:email' AS rule, CAST(employee_id AS VARCHAR) AS row_key, CAST(email AS VARCHAR) AS detail FROM (SELECT DISTINCT * FROM employees) r WHERE email IS NOT NULL AND (lower(email)) IN (SELECT (lower(email)) FROM (SELECT DISTINCT employee_id, email FROM employees) WHERE email IS NOT NULL GROUP BY lower(email) HAVING COUNT(DISTINCT employee_id) >= 2)
UNION ALL
SELECT 'warehouses' AS table_name, 'unique:warehouse_name' AS rule, CAST(warehouse_id AS VARCHAR) AS row_key, CAST(warehouse_name AS VARCHAR) AS detail FROM (SELECT DISTINCT * FROM warehouses) r WHERE warehouse_name IS NOT NULL AND (lower(warehouse_name)) IN (SELECT (lower(warehouse_name)) FROM (SELECT DISTINCT warehouse_id, warehouse_name FROM warehouses) WHERE warehouse_name IS NOT NULL GROUP BY lower(warehouse_name) HAVING COUNT(DISTINCT warehouse_id) >= 2)
UNION ALL
SELECT 'teams' AS table_name, 'unique:team_name' AS rule, CAST(team_id AS VARCHAR) AS row_key, CAST(team_name AS VARCHAR) AS detail FROM (SELECT DISTINCT * FROM teams) r WHERE team_name IS NOT NULL AND (lower(team_name)) IN (SELECT (lower(team_name)) FROM (SELECT DISTINCT team_id, team_name FROM teams) WHERE team_name IS NOT NULL GROUP BY lower(team_name) HAVING COUNT(DISTINCT team_id) >= 2)
UNION ALL
SELECT 'prod_department' AS table_name, 'unique:department_name' AS rule, CAST(department_id AS VARCHAR) AS row_key, CAST(department_name AS VARCHAR) AS detail FROM (SELECT DISTINCT * FROM prod_department) r WHERE department_name IS NOT NULL AND (lower(department_name)) IN (SELECT (lower(department_name)) FROM (SELECT DISTINCT department_id, department_name FROM prod_department) WHERE department_name IS NOT NULL GROUP BY lower(department_name) HAVING COUNT(DISTINCT department_id) >= 2)
UNION ALL
SELECT 'orderitems' AS table_name, 'unique:order_id,product_id' AS rule, CAST(orderitem_id AS VARCHAR) AS row_key, CAST(order_id AS VARCHAR) || '|' || CAST(product_id AS VARCHAR) AS detail FROM (SELECT DISTINCT * FROM orderitems) r WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND (order_id, product_id) IN (SELECT (order_id, product_id) FROM (SELECT DISTINCT orderitem_id, order_id, product_id FROM orderitems) WHERE order_id IS NOT NULL AND product_id IS NOT NULL GROUP BY order_id, product_id HAVING COUNT(DISTINCT orderitem_id) >= 2)
UNION ALL
SELECT 'order_returns' AS table_name, 'unique:order_id' AS rule, CAST(return_id AS VARCHAR) AS row_key, CAST(order_id AS VARCHAR) AS detail FROM (SELECT DISTINCT * FROM order_returns) r WHERE order_id IS NOT NULL AND (order_id) IN (SELECT (order_id) FROM (SELECT DISTINCT return_id, order_id FROM order_returns) WHERE order_id IS NOT NULL GROUP BY order_id HAVING COUNT(DISTINCT return_id) >= 2)
)
