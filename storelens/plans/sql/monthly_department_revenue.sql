-- Live revenue, units and orders per month and product department.
WITH o AS (SELECT DISTINCT * FROM customer_orders),
     l AS (SELECT DISTINCT * FROM orderitems)
SELECT strftime(o.created_at, '%Y-%m') AS sales_month, min(pd.department_name) AS department_name,
       SUM(l.quantity * l.unit_price) AS revenue, SUM(l.quantity) AS units,
       COUNT(DISTINCT o.order_id) AS orders
FROM o JOIN l ON l.order_id = o.order_id
       JOIN products p ON p.product_id = l.product_id
       JOIN prod_department pd ON pd.department_id = p.department_id
WHERE lower(o.current_status) <> 'cancelled'
GROUP BY 1, lower(pd.department_name)
