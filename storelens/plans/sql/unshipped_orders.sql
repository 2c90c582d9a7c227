WITH o AS (SELECT DISTINCT order_id, customer_id, created_at, current_status FROM customer_orders),
     s AS (SELECT order_id, min(created_at) AS shipped_at FROM shipments GROUP BY order_id)
SELECT o.order_id, customer_id, created_at, current_status
FROM o LEFT JOIN s USING (order_id)
WHERE lower(current_status) <> 'cancelled'
  AND created_at + INTERVAL 96 HOUR < (SELECT max(created_at) FROM customer_orders)
  AND (shipped_at IS NULL OR shipped_at > created_at + INTERVAL 96 HOUR)
