-- Count, mean, minimum and maximum calendar days to delivery per warehouse.
WITH s AS (SELECT * FROM (SELECT DISTINCT * FROM shipments)
           QUALIFY ROW_NUMBER() OVER (PARTITION BY shipment_id ORDER BY updated_at DESC) = 1),
     d AS (SELECT warehouse_id, CAST(delivered_at AS DATE) - CAST(created_at AS DATE) AS days
           FROM s WHERE delivered_at IS NOT NULL)
SELECT w.warehouse_id, w.warehouse_name, COUNT(*) AS shipments, AVG(days) AS avg_days,
       MIN(days) AS min_days, MAX(days) AS max_days
FROM d JOIN warehouses w ON w.warehouse_id = d.warehouse_id
GROUP BY 1, 2
