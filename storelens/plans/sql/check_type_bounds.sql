-- Text longer than its declared length, in code points.
SELECT DISTINCT * FROM (
SELECT 'locations' AS table_name, 'length' AS rule, CAST(postal_code AS VARCHAR) AS row_key, 'postal_code' AS detail FROM (SELECT DISTINCT * FROM locations) WHERE length(postal_code) > 5
UNION ALL
SELECT 'locations' AS table_name, 'length' AS rule, CAST(postal_code AS VARCHAR) AS row_key, 'city' AS detail FROM (SELECT DISTINCT * FROM locations) WHERE length(city) > 50
UNION ALL
SELECT 'prod_department' AS table_name, 'length' AS rule, CAST(department_id AS VARCHAR) AS row_key, 'department_name' AS detail FROM (SELECT DISTINCT * FROM prod_department) WHERE length(department_name) > 50
UNION ALL
SELECT 'products' AS table_name, 'length' AS rule, CAST(product_id AS VARCHAR) AS row_key, 'product_name' AS detail FROM (SELECT DISTINCT * FROM products) WHERE length(product_name) > 100
UNION ALL
SELECT 'warehouses' AS table_name, 'length' AS rule, CAST(warehouse_id AS VARCHAR) AS row_key, 'warehouse_name' AS detail FROM (SELECT DISTINCT * FROM warehouses) WHERE length(warehouse_name) > 100
UNION ALL
SELECT 'warehouses' AS table_name, 'length' AS rule, CAST(warehouse_id AS VARCHAR) AS row_key, 'address' AS detail FROM (SELECT DISTINCT * FROM warehouses) WHERE length(address) > 200
UNION ALL
SELECT 'warehouses' AS table_name, 'length' AS rule, CAST(warehouse_id AS VARCHAR) AS row_key, 'postal_code' AS detail FROM (SELECT DISTINCT * FROM warehouses) WHERE length(postal_code) > 5
UNION ALL
SELECT 'teams' AS table_name, 'length' AS rule, CAST(team_id AS VARCHAR) AS row_key, 'team_name' AS detail FROM (SELECT DISTINCT * FROM teams) WHERE length(team_name) > 50
UNION ALL
SELECT 'teams' AS table_name, 'length' AS rule, CAST(team_id AS VARCHAR) AS row_key, 'postal_code' AS detail FROM (SELECT DISTINCT * FROM teams) WHERE length(postal_code) > 5
UNION ALL
SELECT 'employees' AS table_name, 'length' AS rule, CAST(employee_id AS VARCHAR) AS row_key, 'first_name' AS detail FROM (SELECT DISTINCT * FROM employees) WHERE length(first_name) > 100
UNION ALL
SELECT 'employees' AS table_name, 'length' AS rule, CAST(employee_id AS VARCHAR) AS row_key, 'last_name' AS detail FROM (SELECT DISTINCT * FROM employees) WHERE length(last_name) > 100
UNION ALL
SELECT 'employees' AS table_name, 'length' AS rule, CAST(employee_id AS VARCHAR) AS row_key, 'telephone' AS detail FROM (SELECT DISTINCT * FROM employees) WHERE length(telephone) > 50
UNION ALL
SELECT 'employees' AS table_name, 'length' AS rule, CAST(employee_id AS VARCHAR) AS row_key, 'email' AS detail FROM (SELECT DISTINCT * FROM employees) WHERE length(email) > 75
UNION ALL
SELECT 'employees' AS table_name, 'length' AS rule, CAST(employee_id AS VARCHAR) AS row_key, 'address' AS detail FROM (SELECT DISTINCT * FROM employees) WHERE length(address) > 200
UNION ALL
SELECT 'employees' AS table_name, 'length' AS rule, CAST(employee_id AS VARCHAR) AS row_key, 'postal_code' AS detail FROM (SELECT DISTINCT * FROM employees) WHERE length(postal_code) > 5
UNION ALL
SELECT 'customers' AS table_name, 'length' AS rule, CAST(customer_id AS VARCHAR) AS row_key, 'first_name' AS detail FROM (SELECT DISTINCT * FROM customers) WHERE length(first_name) > 100
UNION ALL
SELECT 'customers' AS table_name, 'length' AS rule, CAST(customer_id AS VARCHAR) AS row_key, 'last_name' AS detail FROM (SELECT DISTINCT * FROM customers) WHERE length(last_name) > 100
UNION ALL
SELECT 'customers' AS table_name, 'length' AS rule, CAST(customer_id AS VARCHAR) AS row_key, 'telephone' AS detail FROM (SELECT DISTINCT * FROM customers) WHERE length(telephone) > 50
UNION ALL
SELECT 'customers' AS table_name, 'length' AS rule, CAST(customer_id AS VARCHAR) AS row_key, 'email' AS detail FROM (SELECT DISTINCT * FROM customers) WHERE length(email) > 75
UNION ALL
SELECT 'customers' AS table_name, 'length' AS rule, CAST(customer_id AS VARCHAR) AS row_key, 'address' AS detail FROM (SELECT DISTINCT * FROM customers) WHERE length(address) > 200
UNION ALL
SELECT 'customers' AS table_name, 'length' AS rule, CAST(customer_id AS VARCHAR) AS row_key, 'postal_code' AS detail FROM (SELECT DISTINCT * FROM customers) WHERE length(postal_code) > 5
UNION ALL
SELECT 'customer_orders' AS table_name, 'length' AS rule, CAST(order_id AS VARCHAR) AS row_key, 'current_status' AS detail FROM (SELECT DISTINCT * FROM customer_orders) WHERE length(current_status) > 50
UNION ALL
SELECT 'shipments' AS table_name, 'length' AS rule, CAST(shipment_id AS VARCHAR) || '|' || strftime(updated_at, '%Y-%m-%d %H:%M:%S.%f') AS row_key, 'current_status' AS detail FROM (SELECT DISTINCT * FROM shipments) WHERE length(current_status) > 50
UNION ALL
SELECT 'order_returns' AS table_name, 'length' AS rule, CAST(return_id AS VARCHAR) AS row_key, 'return_status' AS detail FROM (SELECT DISTINCT * FROM order_returns) WHERE length(return_status) > 50
UNION ALL
SELECT 'returnitems' AS table_name, 'length' AS rule, CAST(return_id AS VARCHAR) || '|' || CAST(orderitem_id AS VARCHAR) AS row_key, 'reason' AS detail FROM (SELECT DISTINCT * FROM returnitems) WHERE length(reason) > 200
)
