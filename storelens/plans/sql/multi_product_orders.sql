-- Orders of any status with more than one line and their distinct products.
WITH o AS (SELECT DISTINCT * FROM customer_orders),
     l AS (SELECT DISTINCT * FROM orderitems),
     c AS (SELECT DISTINCT customer_id FROM customers)
SELECT o.customer_id, l.order_id, COUNT(DISTINCT l.product_id) AS product_count
FROM l JOIN o ON o.order_id = l.order_id JOIN c ON c.customer_id = o.customer_id
GROUP BY o.customer_id, l.order_id
HAVING COUNT(*) > 1
