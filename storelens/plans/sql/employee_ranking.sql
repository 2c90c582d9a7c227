-- Live revenue per seller, ranked overall and within the team.
WITH o AS (SELECT DISTINCT * FROM customer_orders),
     l AS (SELECT DISTINCT * FROM orderitems),
     s AS (
       SELECT t.team_name, e.first_name || ' ' || e.last_name AS employee_name,
              SUM(l.quantity * l.unit_price) AS total_revenue
       FROM o JOIN employees e ON e.employee_id = o.employee_id
              JOIN teams t ON t.team_id = e.team_id
              JOIN l ON l.order_id = o.order_id
       WHERE lower(o.current_status) <> 'cancelled'
       GROUP BY 1, 2)
SELECT RANK() OVER (ORDER BY total_revenue DESC NULLS LAST) AS overall_rank, team_name,
       employee_name, total_revenue,
       RANK() OVER (PARTITION BY team_name ORDER BY total_revenue DESC NULLS LAST) AS team_rank
FROM s ORDER BY overall_rank
