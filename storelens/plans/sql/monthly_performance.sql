-- Live orders, revenue, distinct customers and mean order value per month.
WITH o AS (SELECT DISTINCT * FROM customer_orders),
     l AS (SELECT DISTINCT * FROM orderitems),
     per_order AS (
       SELECT o.order_id, o.customer_id, strftime(o.created_at, '%Y-%m') AS sales_month,
              SUM(l.quantity * l.unit_price) AS revenue
       FROM o JOIN l ON o.order_id = l.order_id
       WHERE lower(o.current_status) <> 'cancelled'
       GROUP BY ALL),
     m AS (
       SELECT sales_month, COUNT(*) AS total_orders, SUM(revenue) AS monthly_revenue,
              COUNT(DISTINCT customer_id) AS unique_customers_served
       FROM per_order GROUP BY sales_month)
SELECT sales_month, total_orders, monthly_revenue, unique_customers_served,
       ((CAST(monthly_revenue * 100 AS HUGEINT) * 20000 + total_orders) // (2 * total_orders))
         / 1000000.0 AS avg_order_value
FROM m ORDER BY sales_month DESC
