WITH s AS (
  SELECT warehouse_id, CAST(created_at AS DATE) AS opens,
         CAST(CASE WHEN delivered_at IS NOT NULL THEN delivered_at
                   WHEN lower(current_status) IN ('delivered', 'returned') THEN updated_at END AS DATE) AS closes
  FROM (SELECT DISTINCT * FROM shipments)
  QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY updated_at DESC) = 1),
valid AS (SELECT * FROM s WHERE closes IS NULL OR closes >= opens),
days AS (SELECT warehouse_id, opens AS day FROM valid UNION SELECT warehouse_id, closes FROM valid WHERE closes IS NOT NULL)
SELECT w.warehouse_id, w.warehouse_name, d.day,
       (SELECT COUNT(*) FROM valid v WHERE v.warehouse_id = d.warehouse_id AND v.opens = d.day) AS opened,
       (SELECT COUNT(*) FROM valid v WHERE v.warehouse_id = d.warehouse_id AND v.closes = d.day) AS closed,
       (SELECT COUNT(*) FROM valid v WHERE v.warehouse_id = d.warehouse_id AND v.opens <= d.day
          AND (v.closes IS NULL OR v.closes > d.day)) AS open_shipments
FROM days d JOIN warehouses w USING (warehouse_id)
