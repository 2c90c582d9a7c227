-- Lines of customer 100001's smallest order with at least two lines.
WITH o AS (SELECT DISTINCT * FROM customer_orders),
     l AS (SELECT DISTINCT * FROM orderitems),
     c AS (SELECT DISTINCT * FROM customers),
     pick AS (
       SELECT min(order_id) AS order_id FROM (
         SELECT l.order_id FROM l JOIN o ON o.order_id = l.order_id
         WHERE o.customer_id = 100001 GROUP BY l.order_id HAVING COUNT(*) >= 2))
SELECT l.orderitem_id, l.order_id, l.product_id, l.quantity, l.unit_price, c.customer_id,
       c.first_name || ' ' || c.last_name AS customer_name
FROM l JOIN o ON o.order_id = l.order_id JOIN c ON c.customer_id = o.customer_id
WHERE o.customer_id = 100001 AND l.order_id = (SELECT order_id FROM pick)
