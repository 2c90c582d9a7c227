-- Live revenue per team of any type and its share of all teams' revenue.
WITH o AS (SELECT DISTINCT * FROM customer_orders),
     l AS (SELECT DISTINCT * FROM orderitems),
     t AS (SELECT tm.team_id, tm.team_name, tm.team_type, COUNT(DISTINCT o.order_id) AS orders,
                  SUM(l.quantity * l.unit_price) AS revenue
           FROM o JOIN employees e ON e.employee_id = o.employee_id
                  JOIN teams tm ON tm.team_id = e.team_id
                  JOIN l ON l.order_id = o.order_id
           WHERE lower(o.current_status) <> 'cancelled'
           GROUP BY 1, 2, 3)
SELECT team_id, team_name, team_type, orders, revenue,
       CAST(revenue AS DOUBLE) / CAST(SUM(revenue) OVER () AS DOUBLE) AS revenue_share
FROM t
