-- Exact counterpart of the approximate monthly distinct customer count.
WITH o AS (SELECT DISTINCT * FROM customer_orders),
     l AS (SELECT DISTINCT order_id FROM orderitems)
SELECT strftime(o.created_at, '%Y-%m') AS sales_month, COUNT(*) AS total_orders,
       COUNT(DISTINCT o.customer_id) AS unique_customers_approx
FROM o JOIN l ON l.order_id = o.order_id
WHERE lower(o.current_status) <> 'cancelled'
GROUP BY 1
