-- Every integrity check's violations in one table; nothing de-duplicated across checks.
SELECT * FROM (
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
)
UNION ALL
SELECT * FROM (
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
)
UNION ALL
SELECT * FROM (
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
)
UNION ALL
SELECT * FROM (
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
)
UNION ALL
SELECT * FROM (
SELECT 'locations' AS table_name, 'enum:state' AS rule, CAST(postal_code AS VARCHAR) AS row_key, state AS detail FROM locations WHERE state IS NOT NULL AND lower(state) NOT IN ('berlin', 'hamburg', 'brandenburg')
UNION ALL
SELECT 'teams' AS table_name, 'enum:team_type' AS rule, CAST(team_id AS VARCHAR) AS row_key, team_type AS detail FROM teams WHERE team_type IS NOT NULL AND lower(team_type) NOT IN ('sales', 'hr', 'it', 'logistics')
)
UNION ALL
SELECT * FROM (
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
)
UNION ALL
SELECT 'returnitems' AS table_name, 'return_quantity' AS rule,
       CAST(return_id AS VARCHAR) || '|' || CAST(orderitem_id AS VARCHAR) AS row_key,
       CAST(quantity AS VARCHAR) || '>' || CAST(ordered_quantity AS VARCHAR) AS detail
FROM (
WITH r AS (SELECT DISTINCT return_id, orderitem_id, quantity FROM returnitems),
     l AS (SELECT DISTINCT orderitem_id, quantity AS ordered_quantity FROM orderitems)
SELECT r.return_id, r.orderitem_id, r.quantity, l.ordered_quantity
FROM r JOIN l USING (orderitem_id) WHERE r.quantity > l.ordered_quantity
)
