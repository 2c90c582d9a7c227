-- Denormalised live order lines with month, customer, seller, team and department.
WITH o AS (SELECT DISTINCT * FROM customer_orders),
     l AS (SELECT DISTINCT * FROM orderitems)
SELECT l.orderitem_id, l.order_id, strftime(o.created_at, '%Y-%m') AS sales_month, o.customer_id,
       o.employee_id, t.team_name, t.team_type, pd.department_name, l.quantity, l.unit_price,
       l.quantity * l.unit_price AS revenue
FROM l JOIN o ON o.order_id = l.order_id
       JOIN employees e ON e.employee_id = o.employee_id
       JOIN teams t ON t.team_id = e.team_id
       JOIN products p ON p.product_id = l.product_id
       JOIN prod_department pd ON pd.department_id = p.department_id
WHERE lower(o.current_status) <> 'cancelled'
