-- Load summary of return headers; at most one return per order is kept.
WITH d AS (SELECT *, COUNT(*) AS copies FROM order_returns GROUP BY ALL),
     dup AS (SELECT return_id FROM d GROUP BY 1 HAVING COUNT(*) > 1),
     firsts AS (SELECT order_id, MIN(return_id) AS first_id FROM d
                WHERE order_id IS NOT NULL GROUP BY 1),
     tagged AS (
       SELECT copies,
              return_id IS NULL OR d.order_id IS NULL OR warehouse_id IS NULL
              OR created_at IS NULL OR return_status IS NULL
              OR COALESCE(return_id IN (SELECT return_id FROM dup), false)
              OR COALESCE(lower(return_status) NOT IN ('requested', 'received', 'inspected', 'refunded', 'rejected'), false)
              OR (d.order_id IS NOT NULL AND d.order_id NOT IN (SELECT order_id FROM customer_orders WHERE order_id IS NOT NULL))
              OR (warehouse_id IS NOT NULL AND warehouse_id NOT IN (SELECT warehouse_id FROM warehouses WHERE warehouse_id IS NOT NULL))
              OR COALESCE(return_id > f.first_id, false)
              AS quarantined
       FROM d LEFT JOIN firsts f ON f.order_id = d.order_id)
SELECT SUM(copies) AS rows_read, COUNT(*) AS distinct_rows,
       COUNT(*) FILTER (WHERE NOT quarantined) AS rows_loaded,
       COUNT(*) FILTER (WHERE quarantined) AS rows_quarantined
FROM tagged
