-- Returns, refunded money and returned units per receiving warehouse.
WITH r AS (SELECT DISTINCT * FROM order_returns),
     ri AS (SELECT return_id, SUM(quantity) AS units FROM (SELECT DISTINCT * FROM returnitems) GROUP BY 1)
SELECT w.warehouse_id, w.warehouse_name, COUNT(*) AS returns,
       COALESCE(SUM(CASE WHEN lower(r.return_status) = 'refunded' THEN r.refund_amount END), 0) AS refunded,
       COALESCE(SUM(ri.units), 0) AS units
FROM r JOIN warehouses w ON w.warehouse_id = r.warehouse_id
       LEFT JOIN ri ON ri.return_id = r.return_id
GROUP BY 1, 2
