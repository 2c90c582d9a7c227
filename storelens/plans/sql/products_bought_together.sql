-- For each product the five others in most of its orders, and the lift of each pair.
WITH h AS (SELECT DISTINCT l.order_id, l.product_id
           FROM orderitems l JOIN customer_orders o ON o.order_id = l.order_id
           JOIN products p ON p.product_id = l.product_id
           WHERE LOWER(o.current_status) <> 'cancelled'),
     n AS (SELECT product_id, COUNT(*) AS held FROM h GROUP BY product_id),
     t AS (SELECT a.product_id, b.product_id AS other_product_id, COUNT(*) AS orders_together
           FROM h a JOIN h b ON a.order_id = b.order_id AND a.product_id <> b.product_id
           GROUP BY ALL),
     k AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id
                                        ORDER BY orders_together DESC, other_product_id) AS position FROM t)
SELECT k.product_id, k.position, k.other_product_id, k.orders_together,
       k.orders_together * (SELECT COUNT(DISTINCT order_id) FROM h) / (a.held * b.held) AS lift
FROM k JOIN n a ON a.product_id = k.product_id JOIN n b ON b.product_id = k.other_product_id
WHERE k.position <= 5
