WITH r AS (
  SELECT DISTINCT review_id, department_id, department_name, rating <= 2 AS bad,
         nfc_normalize(lower(review_comment)) AS comment
  FROM reviews JOIN products USING (product_id) JOIN prod_department USING (department_id)
  WHERE review_comment IS NOT NULL AND rating IN (1, 2, 4, 5)),
totals AS (
  SELECT department_id, count(*) FILTER (bad) AS all_bad, count(*) FILTER (NOT bad) AS all_good
  FROM r GROUP BY department_id),
words AS (
  SELECT DISTINCT review_id, department_id, department_name, bad,
         unnest(regexp_extract_all(comment, '\p{L}[\p{L}\p{M}]*')) AS word
  FROM r),
counts AS (
  SELECT department_id, department_name, word, count(*) FILTER (bad) AS bad_reviews,
         count(*) FILTER (NOT bad) AS good_reviews
  FROM words GROUP BY ALL)
SELECT department_id, department_name, word, bad_reviews, good_reviews, bad_reviews / all_bad AS bad_share,
       CASE WHEN all_good = 0 THEN 0 ELSE good_reviews / all_good END AS good_share
FROM counts JOIN totals USING (department_id)
WHERE all_bad > 0 AND bad_reviews * greatest(all_good, 1) > good_reviews * all_bad
