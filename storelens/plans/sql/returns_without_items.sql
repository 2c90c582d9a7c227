-- Return headers whose id appears in no return line.
SELECT DISTINCT return_id, order_id, return_status, refund_amount FROM order_returns
WHERE return_id NOT IN (SELECT return_id FROM returnitems WHERE return_id IS NOT NULL)
