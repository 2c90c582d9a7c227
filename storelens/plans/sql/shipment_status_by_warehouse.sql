-- Current shipments per warehouse and status, with the status's share of the warehouse.
WITH s AS (SELECT * FROM (SELECT DISTINCT * FROM shipments)
           QUALIFY ROW_NUMBER() OVER (PARTITION BY shipment_id ORDER BY updated_at DESC) = 1),
     g AS (SELECT warehouse_id, current_status, COUNT(*) AS shipments FROM s GROUP BY 1, 2)
SELECT g.warehouse_id, w.warehouse_name, g.current_status, g.shipments,
       g.shipments / SUM(g.shipments) OVER (PARTITION BY g.warehouse_id) AS share
FROM g JOIN warehouses w ON w.warehouse_id = g.warehouse_id
