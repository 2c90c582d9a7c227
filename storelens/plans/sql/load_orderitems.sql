-- Load summary of order lines; of two lines for one product and order the first is kept.
WITH d AS (SELECT *, COUNT(*) AS copies FROM orderitems GROUP BY ALL),
     dup AS (SELECT orderitem_id FROM d GROUP BY 1 HAVING COUNT(*) > 1),
     firsts AS (SELECT order_id, product_id, MIN(orderitem_id) AS first_id FROM d
                WHERE order_id IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2),
     tagged AS (
       SELECT copies,
              d.orderitem_id IS NULL OR d.order_id IS NULL OR d.product_id IS NULL
              OR quantity IS NULL OR unit_price IS NULL
              OR COALESCE(d.orderitem_id IN (SELECT orderitem_id FROM dup), false)
              OR (d.order_id IS NOT NULL AND d.order_id NOT IN (SELECT order_id FROM customer_orders WHERE order_id IS NOT NULL))
              OR (d.product_id IS NOT NULL AND d.product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL))
              OR COALESCE(d.orderitem_id > f.first_id, false)
              AS quarantined
       FROM d LEFT JOIN firsts f ON f.order_id = d.order_id AND f.product_id = d.product_id)
SELECT SUM(copies) AS rows_read, COUNT(*) AS distinct_rows,
       COUNT(*) FILTER (WHERE NOT quarantined) AS rows_loaded,
       COUNT(*) FILTER (WHERE quarantined) AS rows_quarantined
FROM tagged
