-- Units sold and returned per product department, with the return rate.
WITH o AS (SELECT DISTINCT order_id, current_status FROM customer_orders),
     l AS (SELECT DISTINCT * FROM orderitems),
     ret AS (SELECT orderitem_id, SUM(quantity) AS returned
             FROM (SELECT DISTINCT * FROM returnitems) GROUP BY 1),
     c AS (SELECT l.*, pd.department_name, ret.returned FROM l
           JOIN o ON o.order_id = l.order_id AND lower(o.current_status) <> 'cancelled'
           JOIN products p ON p.product_id = l.product_id
           JOIN prod_department pd ON pd.department_id = p.department_id
           LEFT JOIN ret ON ret.orderitem_id = l.orderitem_id)
SELECT department_name, SUM(quantity) AS sold_units, COALESCE(SUM(returned), 0) AS returned_units,
       CASE WHEN SUM(quantity) > 0 THEN COALESCE(SUM(returned), 0) / SUM(quantity) END AS return_rate
FROM c GROUP BY 1
