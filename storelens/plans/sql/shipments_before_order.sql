-- Current shipments created strictly before the order they ship.
WITH o AS (SELECT DISTINCT order_id, created_at FROM customer_orders),
     s AS (SELECT * FROM (SELECT DISTINCT * FROM shipments)
           QUALIFY ROW_NUMBER() OVER (PARTITION BY shipment_id ORDER BY updated_at DESC) = 1)
SELECT s.shipment_id, s.order_id, o.created_at AS order_created_at,
       s.created_at AS shipment_created_at,
       (epoch_us(o.created_at) - epoch_us(s.created_at)) // 1000000 AS seconds_early
FROM s JOIN o ON o.order_id = s.order_id
WHERE s.created_at < o.created_at
