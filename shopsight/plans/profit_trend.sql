-- Monthly profit totals for lines whose day-first order date parses.
WITH parsed AS (
  SELECT CASE
           WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
             THEN try_strptime(order_date, '%d/%m/%Y')
           WHEN regexp_full_match(order_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
             THEN try_strptime(order_date, '%d-%m-%Y')
           WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN try_strptime(order_date, '%Y-%m-%d')
         END AS d,
         CASE WHEN isnan(profit) THEN NULL ELSE profit END AS v
  FROM order_lines)
SELECT strftime(d, '%Y-%m') AS month, coalesce(sum(v), 0) AS profit
FROM parsed WHERE d IS NOT NULL
GROUP BY 1 ORDER BY 1
