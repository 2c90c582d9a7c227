-- Live spend and order count of customers with at least two live orders.
WITH o AS (SELECT DISTINCT * FROM customer_orders),
     l AS (SELECT DISTINCT * FROM orderitems),
     c AS (SELECT DISTINCT * FROM customers)
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customer_name,
       SUM(l.quantity * l.unit_price) AS total_spending, COUNT(DISTINCT o.order_id) AS order_count
FROM o JOIN c ON c.customer_id = o.customer_id
       JOIN l ON l.order_id = o.order_id
WHERE lower(o.current_status) <> 'cancelled'
GROUP BY c.customer_id, c.first_name, c.last_name
HAVING COUNT(DISTINCT o.order_id) >= 2
ORDER BY total_spending DESC
