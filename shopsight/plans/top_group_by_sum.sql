-- The category with the largest sales sum and the region with the largest
-- profit sum (smallest name on ties).
WITH c AS (SELECT category AS k, coalesce(sum(CASE WHEN isnan(sales) THEN NULL ELSE sales END), 0) AS v
           FROM order_lines WHERE category IS NOT NULL GROUP BY category),
r AS (SELECT region AS k, coalesce(sum(CASE WHEN isnan(profit) THEN NULL ELSE profit END), 0) AS v
      FROM order_lines WHERE region IS NOT NULL GROUP BY region)
SELECT * FROM (SELECT 'category' AS group_column, 'sales' AS measure, k AS top_value, v AS total
               FROM c ORDER BY v DESC, k ASC LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'region', 'profit', k, v FROM r ORDER BY v DESC, k ASC LIMIT 1)
