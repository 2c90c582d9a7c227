-- The warehouse report computed directly, the day count named delivery_time.
WITH o AS (SELECT DISTINCT order_id, current_status FROM customer_orders),
     s AS (SELECT * FROM (SELECT DISTINCT * FROM shipments)
           QUALIFY ROW_NUMBER() OVER (PARTITION BY shipment_id ORDER BY updated_at DESC) = 1),
     d AS (SELECT s.order_id, w.warehouse_name, loc.city,
                  CAST(s.delivered_at AS DATE) - CAST(s.created_at AS DATE) AS days
           FROM o JOIN s ON s.order_id = o.order_id
                  JOIN warehouses w ON w.warehouse_id = s.warehouse_id
                  JOIN locations loc ON loc.postal_code = w.postal_code
           WHERE lower(o.current_status) = 'delivered')
SELECT order_id, warehouse_name, city, days AS delivery_time FROM d
WHERE days < 2 OR days > 4 ORDER BY days DESC
