-- Every null in a required column, once per distinct row.
SELECT DISTINCT * FROM (
SELECT 'locations' AS table_name, 'not_null' AS rule, CAST(postal_code AS VARCHAR) AS row_key, 'postal_code' AS detail FROM (SELECT DISTINCT * FROM locations) WHERE postal_code IS NULL
UNION ALL
SELECT 'locations' AS table_name, 'not_null' AS rule, CAST(postal_code AS VARCHAR) AS row_key, 'city' AS detail FROM (SELECT DISTINCT * FROM locations) WHERE city IS NULL
UNION ALL
SELECT 'locations' AS table_name, 'not_null' AS rule, CAST(postal_code AS VARCHAR) AS row_key, 'state' AS detail FROM (SELECT DISTINCT * FROM locations) WHERE state IS NULL
UNION ALL
SELECT 'prod_department' AS table_name, 'not_null' AS rule, CAST(department_id AS VARCHAR) AS row_key, 'department_id' AS detail FROM (SELECT DISTINCT * FROM prod_department) WHERE department_id IS NULL
UNION ALL
SELECT 'prod_department' AS table_name, 'not_null' AS rule, CAST(department_id AS VARCHAR) AS row_key, 'department_name' AS detail FROM (SELECT DISTINCT * FROM prod_department) WHERE department_name IS NULL
UNION ALL
SELECT 'products' AS table_name, 'not_null' AS rule, CAST(product_id AS VARCHAR) AS row_key, 'product_id' AS detail FROM (SELECT DISTINCT * FROM products) WHERE product_id IS NULL
UNION ALL
SELECT 'products' AS table_name, 'not_null' AS rule, CAST(product_id AS VARCHAR) AS row_key, 'product_name' AS detail FROM (SELECT DISTINCT * FROM products) WHERE product_name IS NULL
UNION ALL
SELECT 'products' AS table_name, 'not_null' AS rule, CAST(product_id AS VARCHAR) AS row_key, 'department_id' AS detail FROM (SELECT DISTINCT * FROM products) WHERE department_id IS NULL
UNION ALL
SELECT 'products' AS table_name, 'not_null' AS rule, CAST(product_id AS VARCHAR) AS row_key, 'unit_price' AS detail FROM (SELECT DISTINCT * FROM products) WHERE unit_price IS NULL
UNION ALL
SELECT 'warehouses' AS table_name, 'not_null' AS rule, CAST(warehouse_id AS VARCHAR) AS row_key, 'warehouse_id' AS detail FROM (SELECT DISTINCT * FROM warehouses) WHERE warehouse_id IS NULL
UNION ALL
SELECT 'warehouses' AS table_name, 'not_null' AS rule, CAST(warehouse_id AS VARCHAR) AS row_key, 'warehouse_name' AS detail FROM (SELECT DISTINCT * FROM warehouses) WHERE warehouse_name IS NULL
UNION ALL
SELECT 'teams' AS table_name, 'not_null' AS rule, CAST(team_id AS VARCHAR) AS row_key, 'team_id' AS detail FROM (SELECT DISTINCT * FROM teams) WHERE team_id IS NULL
UNION ALL
SELECT 'teams' AS table_name, 'not_null' AS rule, CAST(team_id AS VARCHAR) AS row_key, 'team_name' AS detail FROM (SELECT DISTINCT * FROM teams) WHERE team_name IS NULL
UNION ALL
SELECT 'teams' AS table_name, 'not_null' AS rule, CAST(team_id AS VARCHAR) AS row_key, 'team_type' AS detail FROM (SELECT DISTINCT * FROM teams) WHERE team_type IS NULL
UNION ALL
SELECT 'teams' AS table_name, 'not_null' AS rule, CAST(team_id AS VARCHAR) AS row_key, 'postal_code' AS detail FROM (SELECT DISTINCT * FROM teams) WHERE postal_code IS NULL
UNION ALL
SELECT 'employees' AS table_name, 'not_null' AS rule, CAST(employee_id AS VARCHAR) AS row_key, 'employee_id' AS detail FROM (SELECT DISTINCT * FROM employees) WHERE employee_id IS NULL
UNION ALL
SELECT 'employees' AS table_name, 'not_null' AS rule, CAST(employee_id AS VARCHAR) AS row_key, 'first_name' AS detail FROM (SELECT DISTINCT * FROM employees) WHERE first_name IS NULL
UNION ALL
SELECT 'employees' AS table_name, 'not_null' AS rule, CAST(employee_id AS VARCHAR) AS row_key, 'last_name' AS detail FROM (SELECT DISTINCT * FROM employees) WHERE last_name IS NULL
UNION ALL
SELECT 'employees' AS table_name, 'not_null' AS rule, CAST(employee_id AS VARCHAR) AS row_key, 'telephone' AS detail FROM (SELECT DISTINCT * FROM employees) WHERE telephone IS NULL
UNION ALL
SELECT 'employees' AS table_name, 'not_null' AS rule, CAST(employee_id AS VARCHAR) AS row_key, 'email' AS detail FROM (SELECT DISTINCT * FROM employees) WHERE email IS NULL
UNION ALL
SELECT 'employees' AS table_name, 'not_null' AS rule, CAST(employee_id AS VARCHAR) AS row_key, 'team_id' AS detail FROM (SELECT DISTINCT * FROM employees) WHERE team_id IS NULL
UNION ALL
SELECT 'customers' AS table_name, 'not_null' AS rule, CAST(customer_id AS VARCHAR) AS row_key, 'customer_id' AS detail FROM (SELECT DISTINCT * FROM customers) WHERE customer_id IS NULL
UNION ALL
SELECT 'customers' AS table_name, 'not_null' AS rule, CAST(customer_id AS VARCHAR) AS row_key, 'first_name' AS detail FROM (SELECT DISTINCT * FROM customers) WHERE first_name IS NULL
UNION ALL
SELECT 'customers' AS table_name, 'not_null' AS rule, CAST(customer_id AS VARCHAR) AS row_key, 'last_name' AS detail FROM (SELECT DISTINCT * FROM customers) WHERE last_name IS NULL
UNION ALL
SELECT 'customers' AS table_name, 'not_null' AS rule, CAST(customer_id AS VARCHAR) AS row_key, 'telephone' AS detail FROM (SELECT DISTINCT * FROM customers) WHERE telephone IS NULL
UNION ALL
SELECT 'customers' AS table_name, 'not_null' AS rule, CAST(customer_id AS VARCHAR) AS row_key, 'email' AS detail FROM (SELECT DISTINCT * FROM customers) WHERE email IS NULL
UNION ALL
SELECT 'customer_orders' AS table_name, 'not_null' AS rule, CAST(order_id AS VARCHAR) AS row_key, 'order_id' AS detail FROM (SELECT DISTINCT * FROM customer_orders) WHERE order_id IS NULL
UNION ALL
SELECT 'customer_orders' AS table_name, 'not_null' AS rule, CAST(order_id AS VARCHAR) AS row_key, 'customer_id' AS detail FROM (SELECT DISTINCT * FROM customer_orders) WHERE customer_id IS NULL
UNION ALL
SELECT 'customer_orders' AS table_name, 'not_null' AS rule, CAST(order_id AS VARCHAR) AS row_key, 'created_at' AS detail FROM (SELECT DISTINCT * FROM customer_orders) WHERE created_at IS NULL
UNION ALL
SELECT 'customer_orders' AS table_name, 'not_null' AS rule, CAST(order_id AS VARCHAR) AS row_key, 'current_status' AS detail FROM (SELECT DISTINCT * FROM customer_orders) WHERE current_status IS NULL
UNION ALL
SELECT 'customer_orders' AS table_name, 'not_null' AS rule, CAST(order_id AS VARCHAR) AS row_key, 'employee_id' AS detail FROM (SELECT DISTINCT * FROM customer_orders) WHERE employee_id IS NULL
UNION ALL
SELECT 'orderitems' AS table_name, 'not_null' AS rule, CAST(orderitem_id AS VARCHAR) AS row_key, 'orderitem_id' AS detail FROM (SELECT DISTINCT * FROM orderitems) WHERE orderitem_id IS NULL
UNION ALL
SELECT 'orderitems' AS table_name, 'not_null' AS rule, CAST(orderitem_id AS VARCHAR) AS row_key, 'order_id' AS detail FROM (SELECT DISTINCT * FROM orderitems) WHERE order_id IS NULL
UNION ALL
SELECT 'orderitems' AS table_name, 'not_null' AS rule, CAST(orderitem_id AS VARCHAR) AS row_key, 'product_id' AS detail FROM (SELECT DISTINCT * FROM orderitems) WHERE product_id IS NULL
UNION ALL
SELECT 'orderitems' AS table_name, 'not_null' AS rule, CAST(orderitem_id AS VARCHAR) AS row_key, 'quantity' AS detail FROM (SELECT DISTINCT * FROM orderitems) WHERE quantity IS NULL
UNION ALL
SELECT 'orderitems' AS table_name, 'not_null' AS rule, CAST(orderitem_id AS VARCHAR) AS row_key, 'unit_price' AS detail FROM (SELECT DISTINCT * FROM orderitems) WHERE unit_price IS NULL
UNION ALL
SELECT 'shipments' AS table_name, 'not_null' AS rule, CAST(shipment_id AS VARCHAR) || '|' || strftime(updated_at, '%Y-%m-%d %H:%M:%S.%f') AS row_key, 'shipment_id' AS detail FROM (SELECT DISTINCT * FROM shipments) WHERE shipment_id IS NULL
UNION ALL
SELECT 'shipments' AS table_name, 'not_null' AS rule, CAST(shipment_id AS VARCHAR) || '|' || strftime(updated_at, '%Y-%m-%d %H:%M:%S.%f') AS row_key, 'order_id' AS detail FROM (SELECT DISTINCT * FROM shipments) WHERE order_id IS NULL
UNION ALL
SELECT 'shipments' AS table_name, 'not_null' AS rule, CAST(shipment_id AS VARCHAR) || '|' || strftime(updated_at, '%Y-%m-%d %H:%M:%S.%f') AS row_key, 'warehouse_id' AS detail FROM (SELECT DISTINCT * FROM shipments) WHERE warehouse_id IS NULL
UNION ALL
SELECT 'shipments' AS table_name, 'not_null' AS rule, CAST(shipment_id AS VARCHAR) || '|' || strftime(updated_at, '%Y-%m-%d %H:%M:%S.%f') AS row_key, 'current_status' AS detail FROM (SELECT DISTINCT * FROM shipments) WHERE current_status IS NULL
UNION ALL
SELECT 'shipments' AS table_name, 'not_null' AS rule, CAST(shipment_id AS VARCHAR) || '|' || strftime(updated_at, '%Y-%m-%d %H:%M:%S.%f') AS row_key, 'created_at' AS detail FROM (SELECT DISTINCT * FROM shipments) WHERE created_at IS NULL
UNION ALL
SELECT 'order_returns' AS table_name, 'not_null' AS rule, CAST(return_id AS VARCHAR) AS row_key, 'return_id' AS detail FROM (SELECT DISTINCT * FROM order_returns) WHERE return_id IS NULL
UNION ALL
SELECT 'order_returns' AS table_name, 'not_null' AS rule, CAST(return_id AS VARCHAR) AS row_key, 'order_id' AS detail FROM (SELECT DISTINCT * FROM order_returns) WHERE order_id IS NULL
UNION ALL
SELECT 'order_returns' AS table_name, 'not_null' AS rule, CAST(return_id AS VARCHAR) AS row_key, 'warehouse_id' AS detail FROM (SELECT DISTINCT * FROM order_returns) WHERE warehouse_id IS NULL
UNION ALL
SELECT 'order_returns' AS table_name, 'not_null' AS rule, CAST(return_id AS VARCHAR) AS row_key, 'created_at' AS detail FROM (SELECT DISTINCT * FROM order_returns) WHERE created_at IS NULL
UNION ALL
SELECT 'order_returns' AS table_name, 'not_null' AS rule, CAST(return_id AS VARCHAR) AS row_key, 'return_status' AS detail FROM (SELECT DISTINCT * FROM order_returns) WHERE return_status IS NULL
UNION ALL
SELECT 'returnitems' AS table_name, 'not_null' AS rule, CAST(return_id AS VARCHAR) || '|' || CAST(orderitem_id AS VARCHAR) AS row_key, 'return_id' AS detail FROM (SELECT DISTINCT * FROM returnitems) WHERE return_id IS NULL
UNION ALL
SELECT 'returnitems' AS table_name, 'not_null' AS rule, CAST(return_id AS VARCHAR) || '|' || CAST(orderitem_id AS VARCHAR) AS row_key, 'orderitem_id' AS detail FROM (SELECT DISTINCT * FROM returnitems) WHERE orderitem_id IS NULL
UNION ALL
SELECT 'returnitems' AS table_name, 'not_null' AS rule, CAST(return_id AS VARCHAR) || '|' || CAST(orderitem_id AS VARCHAR) AS row_key, 'quantity' AS detail FROM (SELECT DISTINCT * FROM returnitems) WHERE quantity IS NULL
)
