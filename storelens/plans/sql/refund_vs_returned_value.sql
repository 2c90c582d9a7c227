-- Returns refunded more than the value of the goods sent back.
WITH r AS (SELECT DISTINCT * FROM order_returns),
     ri AS (SELECT DISTINCT * FROM returnitems),
     l AS (SELECT DISTINCT orderitem_id, unit_price FROM orderitems),
     v AS (SELECT ri.return_id, COALESCE(SUM(ri.quantity * l.unit_price), 0) AS returned_value
           FROM ri LEFT JOIN l ON l.orderitem_id = ri.orderitem_id GROUP BY 1)
SELECT r.return_id, r.order_id, r.refund_amount, v.returned_value,
       r.refund_amount - v.returned_value AS excess
FROM r JOIN v ON v.return_id = r.return_id
WHERE r.refund_amount IS NOT NULL AND r.refund_amount > v.returned_value
