-- Rows to quarantine for a missing parent ('orphan') or only invalid parents ('cascade').
WITH c AS (SELECT DISTINCT customer_id FROM customers WHERE customer_id IS NOT NULL),
     e AS (SELECT DISTINCT employee_id FROM employees WHERE employee_id IS NOT NULL),
     w AS (SELECT DISTINCT warehouse_id FROM warehouses WHERE warehouse_id IS NOT NULL),
     p AS (SELECT DISTINCT product_id FROM products WHERE product_id IS NOT NULL),
     o AS (SELECT DISTINCT * FROM customer_orders),
     o_state AS (
       SELECT order_id,
              CASE WHEN (customer_id IS NOT NULL AND customer_id NOT IN (SELECT * FROM c))
                     OR (employee_id IS NOT NULL AND employee_id NOT IN (SELECT * FROM e))
                   THEN 'orphan' END AS reason
       FROM o),
     o_valid AS (SELECT order_id, MAX(CASE WHEN reason IS NULL THEN 1 ELSE 0 END) AS valid
                 FROM o_state GROUP BY 1),
     l AS (SELECT DISTINCT * FROM orderitems),
     l_state AS (
       SELECT l.orderitem_id,
              CASE WHEN (l.order_id IS NOT NULL AND ov.order_id IS NULL)
                     OR (l.product_id IS NOT NULL AND l.product_id NOT IN (SELECT * FROM p))
                   THEN 'orphan'
                   WHEN ov.valid = 0 THEN 'cascade' END AS reason
       FROM l LEFT JOIN o_valid ov ON ov.order_id = l.order_id),
     l_valid AS (SELECT orderitem_id, MAX(CASE WHEN reason IS NULL THEN 1 ELSE 0 END) AS valid
                 FROM l_state GROUP BY 1),
     s_state AS (
       SELECT s.shipment_id, s.updated_at,
              CASE WHEN (s.order_id IS NOT NULL AND ov.order_id IS NULL)
                     OR (s.warehouse_id IS NOT NULL AND s.warehouse_id NOT IN (SELECT * FROM w))
                   THEN 'orphan'
                   WHEN ov.valid = 0 THEN 'cascade' END AS reason
       FROM (SELECT DISTINCT * FROM shipments) s LEFT JOIN o_valid ov ON ov.order_id = s.order_id),
     r_state AS (
       SELECT r.return_id,
              CASE WHEN (r.order_id IS NOT NULL AND ov.order_id IS NULL)
                     OR (r.warehouse_id IS NOT NULL AND r.warehouse_id NOT IN (SELECT * FROM w))
                   THEN 'orphan'
                   WHEN ov.valid = 0 THEN 'cascade' END AS reason
       FROM (SELECT DISTINCT * FROM order_returns) r LEFT JOIN o_valid ov ON ov.order_id = r.order_id),
     r_valid AS (SELECT return_id, MAX(CASE WHEN reason IS NULL THEN 1 ELSE 0 END) AS valid
                 FROM r_state GROUP BY 1),
     ri_state AS (
       SELECT ri.return_id, ri.orderitem_id,
              CASE WHEN (ri.return_id IS NOT NULL AND rv.return_id IS NULL)
                     OR (ri.orderitem_id IS NOT NULL AND lv.orderitem_id IS NULL)
                   THEN 'orphan'
                   WHEN rv.valid = 0 OR lv.valid = 0 THEN 'cascade' END AS reason
       FROM (SELECT DISTINCT * FROM returnitems) ri
       LEFT JOIN r_valid rv ON rv.return_id = ri.return_id
       LEFT JOIN l_valid lv ON lv.orderitem_id = ri.orderitem_id)
SELECT DISTINCT * FROM (
  SELECT 'customer_orders' AS table_name, CAST(order_id AS VARCHAR) AS row_key, reason
  FROM o_state WHERE reason IS NOT NULL
  UNION ALL
  SELECT 'orderitems', CAST(orderitem_id AS VARCHAR), reason FROM l_state WHERE reason IS NOT NULL
  UNION ALL
  SELECT 'shipments', CAST(shipment_id AS VARCHAR) || '|' || strftime(updated_at, '%Y-%m-%d %H:%M:%S.%f'),
         reason FROM s_state WHERE reason IS NOT NULL
  UNION ALL
  SELECT 'order_returns', CAST(return_id AS VARCHAR), reason FROM r_state WHERE reason IS NOT NULL
  UNION ALL
  SELECT 'returnitems', CAST(return_id AS VARCHAR) || '|' || CAST(orderitem_id AS VARCHAR), reason
  FROM ri_state WHERE reason IS NOT NULL)
