-- Customers by month of first live order, and how many order again in each later month.
WITH c AS (SELECT o.customer_id, o.order_id, o.created_at, SUM(l.quantity * l.unit_price) AS revenue
           FROM (SELECT DISTINCT * FROM customer_orders) o
           JOIN (SELECT DISTINCT * FROM orderitems) l ON l.order_id = o.order_id
           WHERE LOWER(o.current_status) <> 'cancelled'
           GROUP BY ALL),
     f AS (SELECT customer_id, MIN(created_at) AS first_at FROM c GROUP BY customer_id),
     n AS (SELECT strftime(first_at, '%Y-%m') AS cohort_month, COUNT(*) AS cohort_size FROM f GROUP BY 1)
SELECT n.cohort_month, DATE_DIFF('month', f.first_at, c.created_at) AS months_since, n.cohort_size,
       COUNT(DISTINCT c.customer_id) AS active_customers,
       COUNT(DISTINCT c.customer_id) / n.cohort_size AS retention,
       COALESCE(SUM(c.revenue), 0) AS revenue
FROM c JOIN f ON f.customer_id = c.customer_id JOIN n ON n.cohort_month = strftime(f.first_at, '%Y-%m')
GROUP BY 1, 2, 3
