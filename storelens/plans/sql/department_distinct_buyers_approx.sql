-- Exact counterpart of the approximate distinct buyers per department.
WITH o AS (SELECT DISTINCT * FROM customer_orders),
     l AS (SELECT DISTINCT * FROM orderitems)
SELECT pd.department_name, COUNT(*) AS lines, COUNT(DISTINCT o.customer_id) AS buyers_approx
FROM l JOIN o ON o.order_id = l.order_id
       JOIN products p ON p.product_id = l.product_id
       JOIN prod_department pd ON pd.department_id = p.department_id
WHERE lower(o.current_status) <> 'cancelled'
GROUP BY 1
