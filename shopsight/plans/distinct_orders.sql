-- Exact number of distinct non-null order ids.
SELECT CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders FROM order_lines
