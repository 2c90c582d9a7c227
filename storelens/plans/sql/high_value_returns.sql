-- Returns with lines refunded above the mean refund, graded by impact.
WITH r AS (SELECT DISTINCT * FROM order_returns),
     ri AS (SELECT DISTINCT * FROM returnitems),
     g AS (SELECT r.return_id, r.order_id, SUM(ri.quantity) AS total_items_returned, r.refund_amount
           FROM r JOIN ri ON ri.return_id = r.return_id
           GROUP BY r.return_id, r.order_id, r.refund_amount)
SELECT return_id, order_id, total_items_returned, refund_amount,
       CASE WHEN refund_amount > 350 OR total_items_returned >= 10 THEN 'Critical Loss'
            WHEN refund_amount > 50 OR total_items_returned >= 5 THEN 'Significant'
            ELSE 'Minor' END AS impact_level
FROM g
WHERE refund_amount * (SELECT COUNT(refund_amount) FROM r) > (SELECT SUM(refund_amount) FROM r)
ORDER BY refund_amount DESC
