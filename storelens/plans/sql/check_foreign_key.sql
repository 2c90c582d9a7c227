-- Non-null references, status values included, without a parent row.
SELECT DISTINCT * FROM (
SELECT 'customers' AS table_name, 'foreign_key:postal_code' AS rule, CAST(customer_id AS VARCHAR) AS row_key, CAST(postal_code AS VARCHAR) AS detail FROM customers c WHERE postal_code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM locations p WHERE lower(p.postal_code) = lower(c.postal_code))
UNION ALL
SELECT 'employees' AS table_name, 'foreign_key:postal_code' AS rule, CAST(employee_id AS VARCHAR) AS row_key, CAST(postal_code AS VARCHAR) AS detail FROM employees c WHERE postal_code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM locations p WHERE lower(p.postal_code) = lower(c.postal_code))
UNION ALL
SELECT 'warehouses' AS table_name, 'foreign_key:postal_code' AS rule, CAST(warehouse_id AS VARCHAR) AS row_key, CAST(postal_code AS VARCHAR) AS detail FROM warehouses c WHERE postal_code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM locations p WHERE lower(p.postal_code) = lower(c.postal_code))
UNION ALL
SELECT 'teams' AS table_name, 'foreign_key:postal_code' AS rule, CAST(team_id AS VARCHAR) AS row_key, CAST(postal_code AS VARCHAR) AS detail FROM teams c WHERE postal_code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM locations p WHERE lower(p.postal_code) = lower(c.postal_code))
UNION ALL
SELECT 'teams' AS table_name, 'foreign_key:warehouse_id' AS rule, CAST(team_id AS VARCHAR) AS row_key, CAST(warehouse_id AS VARCHAR) AS detail FROM teams c WHERE warehouse_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM warehouses p WHERE p.warehouse_id = c.warehouse_id)
UNION ALL
SELECT 'employees' AS table_name, 'foreign_key:team_id' AS rule, CAST(employee_id AS VARCHAR) AS row_key, CAST(team_id AS VARCHAR) AS detail FROM employees c WHERE team_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM teams p WHERE p.team_id = c.team_id)
UNION ALL
SELECT 'products' AS table_name, 'foreign_key:department_id' AS rule, CAST(product_id AS VARCHAR) AS row_key, CAST(department_id AS VARCHAR) AS detail FROM products c WHERE department_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM prod_department p WHERE p.department_id = c.department_id)
UNION ALL
SELECT 'customer_orders' AS table_name, 'foreign_key:customer_id' AS rule, CAST(order_id AS VARCHAR) AS row_key, CAST(customer_id AS VARCHAR) AS detail FROM customer_orders c WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers p WHERE p.customer_id = c.customer_id)
UNION ALL
SELECT 'customer_orders' AS table_name, 'foreign_key:employee_id' AS rule, CAST(order_id AS VARCHAR) AS row_key, CAST(employee_id AS VARCHAR) AS detail FROM customer_orders c WHERE employee_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM employees p WHERE p.employee_id = c.employee_id)
UNION ALL
SELECT 'orderitems' AS table_name, 'foreign_key:order_id' AS rule, CAST(orderitem_id AS VARCHAR) AS row_key, CAST(order_id AS VARCHAR) AS detail FROM orderitems c WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customer_orders p WHERE p.order_id = c.order_id)
UNION ALL
SELECT 'orderitems' AS table_name, 'foreign_key:product_id' AS rule, CAST(orderitem_id AS VARCHAR) AS row_key, CAST(product_id AS VARCHAR) AS detail FROM orderitems c WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = c.product_id)
UNION ALL
SELECT 'shipments' AS table_name, 'foreign_key:order_id' AS rule, CAST(shipment_id AS VARCHAR) || '|' || strftime(updated_at, '%Y-%m-%d %H:%M:%S.%f') AS row_key, CAST(order_id AS VARCHAR) AS detail FROM shipments c WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customer_orders p WHERE p.order_id = c.order_id)
UNION ALL
SELECT 'shipments' AS table_name, 'foreign_key:warehouse_id' AS rule, CAST(shipment_id AS VARCHAR) || '|' || strftime(updated_at, '%Y-%m-%d %H:%M:%S.%f') AS row_key, CAST(warehouse_id AS VARCHAR) AS detail FROM shipments c WHERE warehouse_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM warehouses p WHERE p.warehouse_id = c.warehouse_id)
UNION ALL
SELECT 'order_returns' AS table_name, 'foreign_key:order_id' AS rule, CAST(return_id AS VARCHAR) AS row_key, CAST(order_id AS VARCHAR) AS detail FROM order_returns c WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customer_orders p WHERE p.order_id = c.order_id)
UNION ALL
SELECT 'order_returns' AS table_name, 'foreign_key:warehouse_id' AS rule, CAST(return_id AS VARCHAR) AS row_key, CAST(warehouse_id AS VARCHAR) AS detail FROM order_returns c WHERE warehouse_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM warehouses p WHERE p.warehouse_id = c.warehouse_id)
UNION ALL
SELECT 'returnitems' AS table_name, 'foreign_key:return_id' AS rule, CAST(return_id AS VARCHAR) || '|' || CAST(orderitem_id AS VARCHAR) AS row_key, CAST(return_id AS VARCHAR) AS detail FROM returnitems c WHERE return_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM order_returns p WHERE p.return_id = c.return_id)
UNION ALL
SELECT 'returnitems' AS table_name, 'foreign_key:orderitem_id' AS rule, CAST(return_id AS VARCHAR) || '|' || CAST(orderitem_id AS VARCHAR) AS row_key, CAST(orderitem_id AS VARCHAR) AS detail FROM returnitems c WHERE orderitem_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM orderitems p WHERE p.orderitem_id = c.orderitem_id)
UNION ALL
SELECT 'customer_orders', 'foreign_key:current_status', CAST(order_id AS VARCHAR), current_status FROM customer_orders WHERE current_status IS NOT NULL AND lower(current_status) NOT IN ('pending', 'shipped', 'delivered', 'cancelled')
UNION ALL
SELECT 'shipments', 'foreign_key:current_status', CAST(shipment_id AS VARCHAR) || '|' || strftime(updated_at, '%Y-%m-%d %H:%M:%S.%f'), current_status FROM shipments WHERE current_status IS NOT NULL AND lower(current_status) NOT IN ('in warehouse', 'picked', 'in transit', 'delivered', 'returned')
UNION ALL
SELECT 'order_returns', 'foreign_key:return_status', CAST(return_id AS VARCHAR), return_status FROM order_returns WHERE return_status IS NOT NULL AND lower(return_status) NOT IN ('requested', 'received', 'inspected', 'refunded', 'rejected')
)
