-- Headline sales figures: totals, mean discount %, distinct orders, the
-- category with the largest sales sum and the region with the largest
-- profit sum (smallest name on ties).
WITH b AS (
  SELECT category, region, order_id,
         CASE WHEN isnan(sales) THEN NULL ELSE sales END AS s,
         CASE WHEN isnan(profit) THEN NULL ELSE profit END AS p,
         CASE WHEN isnan(discount) THEN NULL ELSE discount END AS d
  FROM order_lines),
tot AS (SELECT sum(s) AS s, sum(p) AS p, avg(d) AS d, count(DISTINCT order_id) AS o FROM b),
cat AS (SELECT category AS k, coalesce(sum(s), 0) AS v FROM b
        WHERE category IS NOT NULL GROUP BY category),
reg AS (SELECT region AS k, coalesce(sum(p), 0) AS v FROM b
        WHERE region IS NOT NULL GROUP BY region)
SELECT round_even(coalesce(tot.s, 0), 2) AS total_sales,
       round_even(coalesce(tot.p, 0), 2) AS total_profit,
       round_even(tot.d * 100, 2) AS avg_discount_pct,
       CAST(tot.o AS BIGINT) AS total_orders,
       (SELECT k FROM cat ORDER BY v DESC, k ASC LIMIT 1) AS top_category,
       (SELECT k FROM reg ORDER BY v DESC, k ASC LIMIT 1) AS most_profitable_region
FROM tot
