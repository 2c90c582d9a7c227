-- Lines, units, revenue and mean line price per department, every order counted.
WITH l AS (SELECT DISTINCT * FROM orderitems),
     dl AS (SELECT p.department_id, l.* FROM l JOIN products p ON p.product_id = l.product_id),
     agg AS (
       SELECT lower(d.department_name) AS k, min(d.department_name) AS department_name,
              COUNT(dl.orderitem_id) AS n, SUM(dl.quantity) AS q,
              SUM(dl.quantity * dl.unit_price) AS r,
              SUM(dl.unit_price) AS ps, COUNT(dl.unit_price) AS pn
       FROM prod_department d LEFT JOIN dl ON d.department_id = dl.department_id
       GROUP BY lower(d.department_name))
SELECT department_name, n AS total_items_sold, COALESCE(q, 0) AS total_quantity,
       COALESCE(r, 0) AS total_revenue,
       COALESCE(CASE WHEN pn > 0 THEN sign(ps) * ((abs(CAST(ps * 100 AS HUGEINT)) * 2 + pn) // (2 * pn)) / 100.0 END, 0)
         AS avg_item_price
FROM agg
