-- Reference tables loaded parents first: a row is quarantined for a rule it breaks itself
-- or for a reference to a parent row that was not loaded.
WITH
loc AS (
  SELECT *, postal_code IS NULL OR city IS NULL OR state IS NULL
         OR postal_code IN (SELECT postal_code FROM locations GROUP BY 1 HAVING COUNT(*) > 1)
         OR COALESCE(lower(state) NOT IN ('berlin', 'hamburg', 'brandenburg'), false)
         OR COALESCE(length(postal_code) > 5, false) OR COALESCE(length(city) > 50, false) AS q
  FROM locations),
loc_ok AS (SELECT lower(postal_code) AS k FROM loc WHERE NOT q),
dep AS (
  SELECT *, department_id IS NULL OR department_name IS NULL
         OR department_id IN (SELECT department_id FROM prod_department GROUP BY 1 HAVING COUNT(*) > 1)
         OR COALESCE(lower(department_name) IN (SELECT lower(department_name) FROM prod_department
                     WHERE department_name IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1), false)
         OR COALESCE(length(department_name) > 50, false) AS q
  FROM prod_department),
wh AS (
  SELECT *, warehouse_id IS NULL OR warehouse_name IS NULL
         OR warehouse_id IN (SELECT warehouse_id FROM warehouses GROUP BY 1 HAVING COUNT(*) > 1)
         OR COALESCE(lower(warehouse_name) IN (SELECT lower(warehouse_name) FROM warehouses
                     WHERE warehouse_name IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1), false)
         OR COALESCE(length(warehouse_name) > 100, false) OR COALESCE(length(address) > 200, false)
         OR COALESCE(length(postal_code) > 5, false)
         OR (postal_code IS NOT NULL AND lower(postal_code) NOT IN (SELECT k FROM loc_ok)) AS q
  FROM warehouses),
tm AS (
  SELECT *, team_id IS NULL OR team_name IS NULL OR team_type IS NULL OR postal_code IS NULL
         OR team_id IN (SELECT team_id FROM teams GROUP BY 1 HAVING COUNT(*) > 1)
         OR COALESCE(lower(team_name) IN (SELECT lower(team_name) FROM teams
                     WHERE team_name IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1), false)
         OR COALESCE(lower(team_type) NOT IN ('sales', 'hr', 'it', 'logistics'), false)
         OR COALESCE(length(team_name) > 50, false) OR COALESCE(length(postal_code) > 5, false)
         OR (postal_code IS NOT NULL AND lower(postal_code) NOT IN (SELECT k FROM loc_ok))
         OR (warehouse_id IS NOT NULL
             AND warehouse_id NOT IN (SELECT warehouse_id FROM wh WHERE NOT q)) AS q
  FROM teams),
emp AS (
  SELECT *, employee_id IS NULL OR first_name IS NULL OR last_name IS NULL OR telephone IS NULL
         OR email IS NULL OR team_id IS NULL
         OR employee_id IN (SELECT employee_id FROM employees GROUP BY 1 HAVING COUNT(*) > 1)
         OR COALESCE(lower(telephone) IN (SELECT lower(telephone) FROM employees
                     WHERE telephone IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1), false)
         OR COALESCE(lower(email) IN (SELECT lower(email) FROM employees
                     WHERE email IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1), false)
         OR COALESCE(length(first_name) > 100, false) OR COALESCE(length(last_name) > 100, false)
         OR COALESCE(length(telephone) > 50, false) OR COALESCE(length(email) > 75, false)
         OR COALESCE(length(address) > 200, false) OR COALESCE(length(postal_code) > 5, false)
         OR (team_id IS NOT NULL AND team_id NOT IN (SELECT team_id FROM tm WHERE NOT q))
         OR (postal_code IS NOT NULL AND lower(postal_code) NOT IN (SELECT k FROM loc_ok)) AS q
  FROM employees),
prod AS (
  SELECT *, product_id IS NULL OR product_name IS NULL OR department_id IS NULL OR unit_price IS NULL
         OR product_id IN (SELECT product_id FROM products GROUP BY 1 HAVING COUNT(*) > 1)
         OR COALESCE(length(product_name) > 100, false)
         OR (department_id IS NOT NULL
             AND department_id NOT IN (SELECT department_id FROM dep WHERE NOT q)) AS q
  FROM products)
SELECT 'locations' AS table_name, COUNT(*) AS rows_read, COUNT(*) FILTER (WHERE NOT q) AS rows_loaded,
       COUNT(*) FILTER (WHERE q) AS rows_quarantined FROM loc
UNION ALL SELECT 'prod_department', COUNT(*), COUNT(*) FILTER (WHERE NOT q), COUNT(*) FILTER (WHERE q) FROM dep
UNION ALL SELECT 'warehouses', COUNT(*), COUNT(*) FILTER (WHERE NOT q), COUNT(*) FILTER (WHERE q) FROM wh
UNION ALL SELECT 'teams', COUNT(*), COUNT(*) FILTER (WHERE NOT q), COUNT(*) FILTER (WHERE q) FROM tm
UNION ALL SELECT 'employees', COUNT(*), COUNT(*) FILTER (WHERE NOT q), COUNT(*) FILTER (WHERE q) FROM emp
UNION ALL SELECT 'products', COUNT(*), COUNT(*) FILTER (WHERE NOT q), COUNT(*) FILTER (WHERE q) FROM prod
