-- Return lines above the quantity ordered on their order line.
WITH r AS (SELECT DISTINCT return_id, orderitem_id, quantity FROM returnitems),
     l AS (SELECT DISTINCT orderitem_id, quantity AS ordered_quantity FROM orderitems)
SELECT r.return_id, r.orderitem_id, r.quantity, l.ordered_quantity
FROM r JOIN l USING (orderitem_id) WHERE r.quantity > l.ordered_quantity
