-- One total per order with lines, whatever its status.
WITH o AS (SELECT DISTINCT * FROM customer_orders),
     l AS (SELECT DISTINCT * FROM orderitems)
SELECT o.order_id, o.customer_id, o.created_at, o.current_status,
       COUNT(*) AS line_count, SUM(l.quantity) AS units,
       SUM(l.quantity * l.unit_price) AS order_total
FROM o JOIN l ON o.order_id = l.order_id
GROUP BY o.order_id, o.customer_id, o.created_at, o.current_status
