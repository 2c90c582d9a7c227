-- Returned lines and units per normalised return reason.
WITH ri AS (SELECT DISTINCT * FROM returnitems)
SELECT lower(trim(nfc_normalize(reason))) AS reason_key, COUNT(*) AS lines, SUM(quantity) AS units
FROM ri GROUP BY 1
