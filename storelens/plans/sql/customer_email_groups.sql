-- Customers sharing an email once case and surrounding spaces are ignored.
WITH c AS (SELECT DISTINCT customer_id, lower(trim(email)) AS email_key FROM customers
           WHERE email IS NOT NULL),
     g AS (SELECT email_key, COUNT(*) AS group_size FROM c GROUP BY 1 HAVING COUNT(*) >= 2)
SELECT c.email_key, c.customer_id, g.group_size FROM c JOIN g USING (email_key)
