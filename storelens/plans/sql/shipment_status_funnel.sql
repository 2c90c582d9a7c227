-- Current shipments per warehouse and status; share of those over four days old still in the warehouse.
WITH s AS (SELECT warehouse_id, LOWER(current_status) AS status,
                  DATE_DIFF('day', created_at, (SELECT MAX(updated_at) FROM shipments)) > 4 AS is_old
           FROM (SELECT DISTINCT * FROM shipments)
           QUALIFY ROW_NUMBER() OVER (PARTITION BY shipment_id ORDER BY updated_at DESC) = 1)
SELECT s.warehouse_id, w.warehouse_name, s.status, COUNT(*) AS shipments,
       (SELECT AVG(CASE WHEN x.status = 'in warehouse' THEN 1.0 ELSE 0.0 END) FROM s x
        WHERE x.warehouse_id = s.warehouse_id AND x.is_old) AS still_in_warehouse_share
FROM s JOIN warehouses w ON w.warehouse_id = s.warehouse_id
GROUP BY s.warehouse_id, w.warehouse_name, s.status
