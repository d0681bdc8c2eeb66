-- The five order lines with the smallest row id, with the table's shape.
SELECT *, (SELECT count(*) FROM order_lines) AS n_rows, CAST(22 AS INTEGER) AS n_columns
FROM order_lines ORDER BY row_id LIMIT 5
