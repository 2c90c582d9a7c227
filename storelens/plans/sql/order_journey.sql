-- Each order with its value, paid amount, shipments and returns, each summed on its own.
WITH s AS (SELECT * FROM (SELECT DISTINCT * FROM shipments)
           QUALIFY ROW_NUMBER() OVER (PARTITION BY shipment_id ORDER BY updated_at DESC) = 1),
     r AS (SELECT DISTINCT * FROM order_returns)
SELECT o.order_id, o.customer_id, o.created_at, o.current_status,
       COALESCE((SELECT SUM(quantity * unit_price) FROM (SELECT DISTINCT * FROM orderitems) l
                 WHERE l.order_id = o.order_id), 0) AS order_total,
       COALESCE((SELECT SUM(amount) FROM (SELECT DISTINCT * FROM payments) p
                 WHERE p.order_id = o.order_id AND LOWER(p.current_status) = 'paid'), 0) AS paid_amount,
       (SELECT COUNT(*) FROM s WHERE s.order_id = o.order_id) AS shipments,
       (SELECT COUNT(delivered_at) FROM s WHERE s.order_id = o.order_id) AS delivered_shipments,
       (SELECT MAX(delivered_at) FROM s WHERE s.order_id = o.order_id) AS last_delivered_at,
       COALESCE((SELECT SUM(i.quantity) FROM (SELECT DISTINCT * FROM returnitems) i
                 JOIN r ON r.return_id = i.return_id WHERE r.order_id = o.order_id), 0) AS returned_units,
       COALESCE((SELECT SUM(refund_amount) FROM r
                 WHERE r.order_id = o.order_id AND LOWER(r.return_status) = 'refunded'), 0) AS refunded_amount
FROM (SELECT DISTINCT * FROM customer_orders) o
