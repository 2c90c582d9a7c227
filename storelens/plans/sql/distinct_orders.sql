-- Order headers, one row per order id.
SELECT DISTINCT * FROM customer_orders
