-- Key values held by two or more rows, and rows with a null key part.
SELECT 'locations' AS table_name, 'primary_key' AS rule, CAST(postal_code AS VARCHAR) AS row_key, CAST(COUNT(*) AS VARCHAR) AS detail FROM locations WHERE postal_code IS NOT NULL GROUP BY postal_code HAVING COUNT(*) >= 2
UNION ALL
SELECT 'locations', 'primary_key', CAST(postal_code AS VARCHAR), 'null' FROM locations WHERE NOT (postal_code IS NOT NULL)
UNION ALL
SELECT 'prod_department' AS table_name, 'primary_key' AS rule, CAST(department_id AS VARCHAR) AS row_key, CAST(COUNT(*) AS VARCHAR) AS detail FROM prod_department WHERE department_id IS NOT NULL GROUP BY department_id HAVING COUNT(*) >= 2
UNION ALL
SELECT 'prod_department', 'primary_key', CAST(department_id AS VARCHAR), 'null' FROM prod_department WHERE NOT (department_id IS NOT NULL)
UNION ALL
SELECT 'products' AS table_name, 'primary_key' AS rule, CAST(product_id AS VARCHAR) AS row_key, CAST(COUNT(*) AS VARCHAR) AS detail FROM products WHERE product_id IS NOT NULL GROUP BY product_id HAVING COUNT(*) >= 2
UNION ALL
SELECT 'products', 'primary_key', CAST(product_id AS VARCHAR), 'null' FROM products WHERE NOT (product_id IS NOT NULL)
UNION ALL
SELECT 'warehouses' AS table_name, 'primary_key' AS rule, CAST(warehouse_id AS VARCHAR) AS row_key, CAST(COUNT(*) AS VARCHAR) AS detail FROM warehouses WHERE warehouse_id IS NOT NULL GROUP BY warehouse_id HAVING COUNT(*) >= 2
UNION ALL
SELECT 'warehouses', 'primary_key', CAST(warehouse_id AS VARCHAR), 'null' FROM warehouses WHERE NOT (warehouse_id IS NOT NULL)
UNION ALL
SELECT 'teams' AS table_name, 'primary_key' AS rule, CAST(team_id AS VARCHAR) AS row_key, CAST(COUNT(*) AS VARCHAR) AS detail FROM teams WHERE team_id IS NOT NULL GROUP BY team_id HAVING COUNT(*) >= 2
UNION ALL
SELECT 'teams', 'primary_key', CAST(team_id AS VARCHAR), 'null' FROM teams WHERE NOT (team_id IS NOT NULL)
UNION ALL
SELECT 'employees' AS table_name, 'primary_key' AS rule, CAST(employee_id AS VARCHAR) AS row_key, CAST(COUNT(*) AS VARCHAR) AS detail FROM employees WHERE employee_id IS NOT NULL GROUP BY employee_id HAVING COUNT(*) >= 2
UNION ALL
SELECT 'employees', 'primary_key', CAST(employee_id AS VARCHAR), 'null' FROM employees WHERE NOT (employee_id IS NOT NULL)
UNION ALL
SELECT 'customers' AS table_name, 'primary_key' AS rule, CAST(customer_id AS VARCHAR) AS row_key, CAST(COUNT(*) AS VARCHAR) AS detail FROM customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING COUNT(*) >= 2
UNION ALL
SELECT 'customers', 'primary_key', CAST(customer_id AS VARCHAR), 'null' FROM customers WHERE NOT (customer_id IS NOT NULL)
UNION ALL
SELECT 'customer_orders' AS table_name, 'primary_key' AS rule, CAST(order_id AS VARCHAR) AS row_key, CAST(COUNT(*) AS VARCHAR) AS detail FROM customer_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING COUNT(*) >= 2
UNION ALL
SELECT 'customer_orders', 'primary_key', CAST(order_id AS VARCHAR), 'null' FROM customer_orders WHERE NOT (order_id IS NOT NULL)
UNION ALL
SELECT 'orderitems' AS table_name, 'primary_key' AS rule, CAST(orderitem_id AS VARCHAR) AS row_key, CAST(COUNT(*) AS VARCHAR) AS detail FROM orderitems WHERE orderitem_id IS NOT NULL GROUP BY orderitem_id HAVING COUNT(*) >= 2
UNION ALL
SELECT 'orderitems', 'primary_key', CAST(orderitem_id AS VARCHAR), 'null' FROM orderitems WHERE NOT (orderitem_id IS NOT NULL)
UNION ALL
SELECT 'shipments' AS table_name, 'primary_key' AS rule, CAST(shipment_id AS VARCHAR) || '|' || strftime(updated_at, '%Y-%m-%d %H:%M:%S.%f') AS row_key, CAST(COUNT(*) AS VARCHAR) AS detail FROM shipments WHERE shipment_id IS NOT NULL AND updated_at IS NOT NULL GROUP BY shipment_id, updated_at HAVING COUNT(*) >= 2
UNION ALL
SELECT 'shipments', 'primary_key', CAST(shipment_id AS VARCHAR) || '|' || strftime(updated_at, '%Y-%m-%d %H:%M:%S.%f'), 'null' FROM shipments WHERE NOT (shipment_id IS NOT NULL AND updated_at IS NOT NULL)
UNION ALL
SELECT 'order_returns' AS table_name, 'primary_key' AS rule, CAST(return_id AS VARCHAR) AS row_key, CAST(COUNT(*) AS VARCHAR) AS detail FROM order_returns WHERE return_id IS NOT NULL GROUP BY return_id HAVING COUNT(*) >= 2
UNION ALL
SELECT 'order_returns', 'primary_key', CAST(return_id AS VARCHAR), 'null' FROM order_returns WHERE NOT (return_id IS NOT NULL)
UNION ALL
SELECT 'returnitems' AS table_name, 'primary_key' AS rule, CAST(return_id AS VARCHAR) || '|' || CAST(orderitem_id AS VARCHAR) AS row_key, CAST(COUNT(*) AS VARCHAR) AS detail FROM returnitems WHERE return_id IS NOT NULL AND orderitem_id IS NOT NULL GROUP BY return_id, orderitem_id HAVING COUNT(*) >= 2
UNION ALL
SELECT 'returnitems', 'primary_key', CAST(return_id AS VARCHAR) || '|' || CAST(orderitem_id AS VARCHAR), 'null' FROM returnitems WHERE NOT (return_id IS NOT NULL AND orderitem_id IS NOT NULL)
