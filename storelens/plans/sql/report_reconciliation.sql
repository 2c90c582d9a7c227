-- Total revenue of each revenue report and of lines of cancelled orders.
WITH o AS (SELECT DISTINCT * FROM customer_orders),
     l AS (SELECT DISTINCT * FROM orderitems),
     live AS (SELECT * FROM o WHERE lower(current_status) <> 'cancelled'),
     pl AS (SELECT l.* FROM l JOIN products p ON p.product_id = l.product_id),
     dl AS (SELECT l.* FROM l JOIN products p ON p.product_id = l.product_id
            JOIN prod_department pd ON pd.department_id = p.department_id)
SELECT 'department_sales' AS measure, COALESCE(SUM(quantity * unit_price), 0) AS revenue FROM dl
UNION ALL
SELECT 'department_sales_live', COALESCE(SUM(quantity * unit_price), 0) FROM dl
  WHERE order_id IN (SELECT order_id FROM live)
UNION ALL
SELECT 'monthly_performance', COALESCE(SUM(l.quantity * l.unit_price), 0) FROM l JOIN live USING (order_id)
UNION ALL
SELECT 'employee_ranking', COALESCE(SUM(l.quantity * l.unit_price), 0)
  FROM l JOIN live USING (order_id) JOIN employees e ON e.employee_id = live.employee_id
  JOIN teams t ON t.team_id = e.team_id
UNION ALL
SELECT 'regional_department_revenue', COALESCE(SUM(dl.quantity * dl.unit_price), 0)
  FROM dl JOIN live USING (order_id) JOIN employees e ON e.employee_id = live.employee_id
  JOIN locations loc ON loc.postal_code = e.postal_code
UNION ALL
SELECT 'cancelled_lines', COALESCE(SUM(pl.quantity * pl.unit_price), 0)
  FROM pl JOIN o USING (order_id) WHERE lower(o.current_status) = 'cancelled'
