-- Priced order lines sold away from the catalogue price.
WITH l AS (SELECT DISTINCT * FROM orderitems)
SELECT l.orderitem_id, l.order_id, l.product_id, l.unit_price, p.unit_price AS catalogue_price,
       l.unit_price - p.unit_price AS difference
FROM l JOIN products p ON p.product_id = l.product_id
WHERE l.unit_price IS NOT NULL AND l.unit_price <> p.unit_price
