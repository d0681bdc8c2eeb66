-- Rows per cleaned table; cleaning keeps every row.
SELECT 'order_lines' AS "table", CAST(count(*) AS BIGINT) AS n_rows FROM order_lines
UNION ALL
SELECT 'telco_customers', CAST(count(*) AS BIGINT) FROM telco_customers
