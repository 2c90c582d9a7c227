-- Days of stock at the rate of sale of the last ninety days.
WITH i AS (SELECT product_id, COALESCE(SUM(quantity_on_hand), 0) AS on_hand
           FROM (SELECT DISTINCT * FROM inventory) GROUP BY product_id),
     u AS (SELECT l.product_id, SUM(l.quantity) AS units
           FROM (SELECT DISTINCT * FROM orderitems) l
           JOIN (SELECT DISTINCT * FROM customer_orders) o ON o.order_id = l.order_id
           WHERE LOWER(o.current_status) <> 'cancelled'
             AND CAST(o.created_at AS DATE) > (SELECT CAST(MAX(created_at) AS DATE) - 90 FROM customer_orders)
           GROUP BY l.product_id)
SELECT p.product_id, p.product_name, i.on_hand, COALESCE(u.units, 0) AS units_sold,
       CASE WHEN u.units > 0 THEN i.on_hand * 90 / u.units END AS cover_days
FROM products p JOIN i ON i.product_id = p.product_id LEFT JOIN u ON u.product_id = p.product_id
