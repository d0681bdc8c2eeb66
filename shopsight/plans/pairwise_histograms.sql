-- Binned counts (ten equal bins between each measure's min and max) for
-- every measure and pair of measures of the order lines.
WITH b AS (SELECT CAST(CASE WHEN isnan(discount) THEN NULL ELSE discount END AS DOUBLE) AS discount, CAST(CASE WHEN isnan(profit) THEN NULL ELSE profit END AS DOUBLE) AS profit, CAST(quantity AS DOUBLE) AS quantity, CAST(CASE WHEN isnan(sales) THEN NULL ELSE sales END AS DOUBLE) AS sales FROM order_lines),
r AS (SELECT min(discount) AS discount_lo, max(discount) AS discount_hi, min(profit) AS profit_lo, max(profit) AS profit_hi, min(quantity) AS quantity_lo, max(quantity) AS quantity_hi, min(sales) AS sales_lo, max(sales) AS sales_hi FROM b),
binned AS (SELECT CASE WHEN discount IS NULL THEN NULL WHEN discount_hi = discount_lo THEN 0 ELSE CAST(least(floor(10 * (discount - discount_lo) / (discount_hi - discount_lo)), 9) AS INTEGER) END AS discount, CASE WHEN profit IS NULL THEN NULL WHEN profit_hi = profit_lo THEN 0 ELSE CAST(least(floor(10 * (profit - profit_lo) / (profit_hi - profit_lo)), 9) AS INTEGER) END AS profit, CASE WHEN quantity IS NULL THEN NULL WHEN quantity_hi = quantity_lo THEN 0 ELSE CAST(least(floor(10 * (quantity - quantity_lo) / (quantity_hi - quantity_lo)), 9) AS INTEGER) END AS quantity, CASE WHEN sales IS NULL THEN NULL WHEN sales_hi = sales_lo THEN 0 ELSE CAST(least(floor(10 * (sales - sales_lo) / (sales_hi - sales_lo)), 9) AS INTEGER) END AS sales FROM b, r)
SELECT 'discount' AS x_column, 'discount' AS y_column, discount AS x_bin, discount AS y_bin, count(*) AS count FROM binned WHERE discount IS NOT NULL AND discount IS NOT NULL GROUP BY discount, discount
UNION ALL
SELECT 'discount' AS x_column, 'profit' AS y_column, discount AS x_bin, profit AS y_bin, count(*) AS count FROM binned WHERE discount IS NOT NULL AND profit IS NOT NULL GROUP BY discount, profit
UNION ALL
SELECT 'discount' AS x_column, 'quantity' AS y_column, discount AS x_bin, quantity AS y_bin, count(*) AS count FROM binned WHERE discount IS NOT NULL AND quantity IS NOT NULL GROUP BY discount, quantity
UNION ALL
SELECT 'discount' AS x_column, 'sales' AS y_column, discount AS x_bin, sales AS y_bin, count(*) AS count FROM binned WHERE discount IS NOT NULL AND sales IS NOT NULL GROUP BY discount, sales
UNION ALL
SELECT 'profit' AS x_column, 'profit' AS y_column, profit AS x_bin, profit AS y_bin, count(*) AS count FROM binned WHERE profit IS NOT NULL AND profit IS NOT NULL GROUP BY profit, profit
UNION ALL
SELECT 'profit' AS x_column, 'quantity' AS y_column, profit AS x_bin, quantity AS y_bin, count(*) AS count FROM binned WHERE profit IS NOT NULL AND quantity IS NOT NULL GROUP BY profit, quantity
UNION ALL
SELECT 'profit' AS x_column, 'sales' AS y_column, profit AS x_bin, sales AS y_bin, count(*) AS count FROM binned WHERE profit IS NOT NULL AND sales IS NOT NULL GROUP BY profit, sales
UNION ALL
SELECT 'quantity' AS x_column, 'quantity' AS y_column, quantity AS x_bin, quantity AS y_bin, count(*) AS count FROM binned WHERE quantity IS NOT NULL AND quantity IS NOT NULL GROUP BY quantity, quantity
UNION ALL
SELECT 'quantity' AS x_column, 'sales' AS y_column, quantity AS x_bin, sales AS y_bin, count(*) AS count FROM binned WHERE quantity IS NOT NULL AND sales IS NOT NULL GROUP BY quantity, sales
UNION ALL
SELECT 'sales' AS x_column, 'sales' AS y_column, sales AS x_bin, sales AS y_bin, count(*) AS count FROM binned WHERE sales IS NOT NULL AND sales IS NOT NULL GROUP BY sales, sales
