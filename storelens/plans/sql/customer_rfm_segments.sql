-- Recency, frequency and spend scores of each customer with live orders that have lines.
WITH o AS (SELECT DISTINCT * FROM customer_orders),
     l AS (SELECT DISTINCT * FROM orderitems),
     c AS (SELECT DISTINCT * FROM customers),
     per_order AS (
       SELECT o.order_id, o.customer_id, o.created_at, SUM(l.quantity * l.unit_price) AS order_total
       FROM o JOIN l ON l.order_id = o.order_id
       WHERE lower(o.current_status) <> 'cancelled'
       GROUP BY o.order_id, o.customer_id, o.created_at),
     per_customer AS (
       SELECT p.customer_id, c.first_name || ' ' || c.last_name AS customer_name,
              MAX(p.created_at) AS last_order_at, COUNT(*) AS order_count,
              SUM(p.order_total) AS total_spending,
              CAST(ROUND(COALESCE(SUM(p.order_total), 0) * 100) AS HUGEINT) AS cents
       FROM per_order p JOIN c ON c.customer_id = p.customer_id
       GROUP BY p.customer_id, c.first_name, c.last_name),
     stats AS (
       SELECT MAX(last_order_at) AS newest, SUM(cents) AS total_cents, COUNT(*) AS n
       FROM per_customer),
     scored AS (
       SELECT p.*, CAST(date_diff('day', CAST(p.last_order_at AS DATE), CAST(s.newest AS DATE)) AS INTEGER) AS recency_days,
              p.cents * s.n AS spend_n, s.total_cents
       FROM per_customer p, stats s),
     graded AS (
       SELECT customer_id, customer_name, last_order_at, recency_days, order_count, total_spending,
              5 - (CASE WHEN recency_days > 30 THEN 1 ELSE 0 END + CASE WHEN recency_days > 90 THEN 1 ELSE 0 END
                   + CASE WHEN recency_days > 180 THEN 1 ELSE 0 END + CASE WHEN recency_days > 365 THEN 1 ELSE 0 END)
                AS recency_score,
              1 + (CASE WHEN order_count >= 2 THEN 1 ELSE 0 END + CASE WHEN order_count >= 3 THEN 1 ELSE 0 END
                   + CASE WHEN order_count >= 5 THEN 1 ELSE 0 END + CASE WHEN order_count >= 10 THEN 1 ELSE 0 END)
                AS frequency_score,
              1 + (CASE WHEN spend_n * 2 >= total_cents THEN 1 ELSE 0 END + CASE WHEN spend_n >= total_cents THEN 1 ELSE 0 END
                   + CASE WHEN spend_n >= 2 * total_cents THEN 1 ELSE 0 END + CASE WHEN spend_n >= 4 * total_cents THEN 1 ELSE 0 END)
                AS monetary_score
       FROM scored)
SELECT *,
       CASE WHEN recency_score >= 4 AND frequency_score >= 4 AND monetary_score >= 4 THEN 'champion'
            WHEN frequency_score >= 4 THEN 'loyal'
            WHEN frequency_score = 1 AND recency_score >= 4 THEN 'new'
            WHEN recency_score <= 2 AND frequency_score >= 3 THEN 'at_risk'
            WHEN recency_score = 1 THEN 'lost'
            ELSE 'regular' END AS segment
FROM graded
