-- The best and worst category findings alone.
WITH b AS (
  SELECT category,
         CASE WHEN isnan(discount) THEN NULL ELSE discount END AS d,
         CASE WHEN isnan(profit) THEN NULL ELSE profit END AS p
  FROM order_lines),
loss AS (SELECT count(*) FILTER (WHERE d > 0.4 AND p < 0) AS n FROM b),
cat AS (SELECT category AS k, avg(p) AS m FROM b
        WHERE category IS NOT NULL GROUP BY category HAVING count(p) > 0),
best AS (SELECT k, m FROM cat ORDER BY m DESC, k ASC LIMIT 1),
worst AS (SELECT k, m FROM cat ORDER BY m ASC, k ASC LIMIT 1),
f AS (
  SELECT 1 AS ord, 'discount_loss' AS rule, 'warning' AS severity,
         CAST(NULL AS VARCHAR) AS subject, CAST(n AS DOUBLE) AS value,
         printf('%d order lines were sold at more than %d%% discount and lost money; '
                || 'review the discount policy.', n, 40) AS message
  FROM loss WHERE n > 0
  UNION ALL
  SELECT 2, 'best_category', 'info', k, m,
         printf('%s earns the highest mean profit per line (%.2f).', k, round_even(m, 2))
  FROM best
  UNION ALL
  SELECT 3, 'worst_category', 'info', k, m,
         printf('%s earns the lowest mean profit per line (%.2f).', k, round_even(m, 2))
  FROM worst)
SELECT CAST(row_number() OVER (ORDER BY ord) AS INTEGER) AS seq, rule, severity, subject,
       value, message
FROM f WHERE rule IN ('best_category', 'worst_category')
