WITH p AS (SELECT DISTINCT * FROM payments),
     clean AS (
       SELECT upper(current_status[1]) || lower(current_status[2:]) AS current_status, amount FROM p
       WHERE payment_id IS NOT NULL AND order_id IS NOT NULL AND payment_method IS NOT NULL
         AND created_at IS NOT NULL AND amount IS NOT NULL AND length(payment_method) <= 50
         AND lower(current_status) IN ('unpaid', 'paid', 'refunded')
         AND order_id IN (SELECT order_id FROM customer_orders WHERE order_id IS NOT NULL)
         AND payment_id NOT IN (SELECT payment_id FROM p WHERE payment_id IS NOT NULL
                                GROUP BY payment_id HAVING COUNT(*) > 1))
SELECT current_status, COUNT(*) AS payments, CAST(SUM(amount) AS DECIMAL(38,2)) AS amount
FROM clean GROUP BY current_status
