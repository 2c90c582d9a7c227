SELECT DISTINCT 'reviews' AS table_name, 'rating_range' AS rule, CAST(review_id AS VARCHAR) AS row_key,
       CAST(rating AS VARCHAR) AS detail
FROM reviews WHERE rating < 1 OR rating > 5
