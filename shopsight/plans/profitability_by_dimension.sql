-- Sales, profit and profit rank (ties share a rank) per value of segment,
-- category and region.
WITH b AS (
  SELECT segment, category, region,
         CASE WHEN isnan(sales) THEN NULL ELSE sales END AS s,
         CASE WHEN isnan(profit) THEN NULL ELSE profit END AS p
  FROM order_lines),
g AS (
  SELECT 'segment' AS dimension, segment AS value, coalesce(sum(s), 0) AS sales,
         coalesce(sum(p), 0) AS profit FROM b WHERE segment IS NOT NULL GROUP BY segment
  UNION ALL
  SELECT 'category', category, coalesce(sum(s), 0), coalesce(sum(p), 0)
  FROM b WHERE category IS NOT NULL GROUP BY category
  UNION ALL
  SELECT 'region', region, coalesce(sum(s), 0), coalesce(sum(p), 0)
  FROM b WHERE region IS NOT NULL GROUP BY region)
SELECT dimension, value, sales, profit,
       CAST(rank() OVER (PARTITION BY dimension ORDER BY profit DESC) AS INTEGER) AS profit_rank
FROM g
