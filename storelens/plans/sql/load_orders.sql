-- Load summary of order headers.
WITH d AS (SELECT *, COUNT(*) AS copies FROM customer_orders GROUP BY ALL),
     dup AS (SELECT order_id FROM d GROUP BY 1 HAVING COUNT(*) > 1),
     tagged AS (
       SELECT copies,
              order_id IS NULL OR customer_id IS NULL OR created_at IS NULL
              OR current_status IS NULL OR employee_id IS NULL
              OR COALESCE(order_id IN (SELECT order_id FROM dup), false)
              OR COALESCE(lower(current_status) NOT IN ('pending', 'shipped', 'delivered', 'cancelled'), false)
              OR (customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL))
              OR (employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM employees WHERE employee_id IS NOT NULL))
              AS quarantined
       FROM d)
SELECT SUM(copies) AS rows_read, COUNT(*) AS distinct_rows,
       COUNT(*) FILTER (WHERE NOT quarantined) AS rows_loaded,
       COUNT(*) FILTER (WHERE quarantined) AS rows_quarantined
FROM tagged
