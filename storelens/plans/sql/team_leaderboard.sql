-- Live orders and revenue per sales team, highest revenue first.
WITH o AS (SELECT DISTINCT * FROM customer_orders),
     l AS (SELECT DISTINCT * FROM orderitems)
SELECT min(t.team_name) AS team_name, COUNT(DISTINCT o.order_id) AS total_orders,
       SUM(l.quantity * l.unit_price) AS total_revenue
FROM o JOIN employees e ON e.employee_id = o.employee_id
       JOIN teams t ON t.team_id = e.team_id
       JOIN l ON l.order_id = o.order_id
WHERE lower(o.current_status) <> 'cancelled' AND lower(t.team_type) = 'sales'
GROUP BY lower(t.team_name)
ORDER BY total_revenue DESC
