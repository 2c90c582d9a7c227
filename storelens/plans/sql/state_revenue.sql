-- Live revenue and orders per federal state of the selling employee.
WITH o AS (SELECT DISTINCT * FROM customer_orders),
     l AS (SELECT DISTINCT * FROM orderitems)
SELECT loc.state, SUM(l.quantity * l.unit_price) AS revenue, COUNT(DISTINCT o.order_id) AS orders
FROM o JOIN employees e ON e.employee_id = o.employee_id
       JOIN locations loc ON loc.postal_code = e.postal_code
       JOIN l ON l.order_id = o.order_id
       JOIN products p ON p.product_id = l.product_id
       JOIN prod_department pd ON pd.department_id = p.department_id
WHERE lower(o.current_status) <> 'cancelled'
GROUP BY 1
