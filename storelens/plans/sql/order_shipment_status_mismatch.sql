-- Orders and current shipments where exactly one of the two says Delivered.
WITH o AS (SELECT DISTINCT order_id, current_status FROM customer_orders),
     s AS (SELECT * FROM (SELECT DISTINCT * FROM shipments)
           QUALIFY ROW_NUMBER() OVER (PARTITION BY shipment_id ORDER BY updated_at DESC) = 1)
SELECT o.order_id, s.shipment_id, o.current_status AS order_status,
       s.current_status AS shipment_status
FROM s JOIN o ON o.order_id = s.order_id
WHERE (lower(o.current_status) = 'delivered') <> (lower(s.current_status) = 'delivered')
