-- Load summary of customers: copies collapse, rows breaking a rule are quarantined.
WITH d AS (SELECT *, COUNT(*) AS copies FROM customers GROUP BY ALL),
     dup AS (SELECT customer_id FROM d GROUP BY 1 HAVING COUNT(*) > 1),
     tel AS (SELECT lower(telephone) AS k FROM d WHERE telephone IS NOT NULL
             GROUP BY 1 HAVING COUNT(DISTINCT customer_id) > 1),
     mail AS (SELECT lower(email) AS k FROM d WHERE email IS NOT NULL
              GROUP BY 1 HAVING COUNT(DISTINCT customer_id) > 1),
     tagged AS (
       SELECT copies,
              COALESCE(customer_id IN (SELECT customer_id FROM dup), false)
              OR first_name IS NULL OR last_name IS NULL OR telephone IS NULL OR email IS NULL
              OR COALESCE(lower(telephone) IN (SELECT k FROM tel), false)
              OR COALESCE(lower(email) IN (SELECT k FROM mail), false)
              OR COALESCE(length(first_name) > 100, false) OR COALESCE(length(last_name) > 100, false)
              OR COALESCE(length(telephone) > 50, false) OR COALESCE(length(email) > 75, false)
              OR COALESCE(length(address) > 200, false) OR COALESCE(length(postal_code) > 5, false)
              OR (postal_code IS NOT NULL
                  AND lower(postal_code) NOT IN (SELECT lower(postal_code) FROM locations))
              AS quarantined
       FROM d)
SELECT SUM(copies) AS rows_read, COUNT(*) AS distinct_rows,
       COUNT(*) FILTER (WHERE NOT quarantined) AS rows_loaded,
       COUNT(*) FILTER (WHERE quarantined) AS rows_quarantined
FROM tagged
