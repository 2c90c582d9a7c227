-- Orders whose id appears in no order line.
SELECT DISTINCT order_id, customer_id, created_at, current_status FROM customer_orders
WHERE order_id NOT IN (SELECT order_id FROM orderitems WHERE order_id IS NOT NULL)
