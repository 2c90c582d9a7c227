-- Live revenue per product, ranked within its department.
WITH o AS (SELECT DISTINCT * FROM customer_orders),
     l AS (SELECT DISTINCT * FROM orderitems),
     pr AS (
       SELECT pd.department_id, pd.department_name, p.product_id, p.product_name,
              SUM(l.quantity * l.unit_price) AS revenue
       FROM o JOIN l ON l.order_id = o.order_id
              JOIN products p ON p.product_id = l.product_id
              JOIN prod_department pd ON pd.department_id = p.department_id
       WHERE lower(o.current_status) <> 'cancelled'
       GROUP BY 1, 2, 3, 4)
SELECT department_name, product_id, product_name, revenue,
       RANK() OVER (PARTITION BY department_id ORDER BY revenue DESC NULLS LAST) AS dept_rank
FROM pr
