-- Observed months plus the next six month starts.
WITH parsed AS (
  SELECT CASE
           WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
             THEN try_strptime(order_date, '%d/%m/%Y')
           WHEN regexp_full_match(order_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
             THEN try_strptime(order_date, '%d-%m-%Y')
           WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN try_strptime(order_date, '%Y-%m-%d')
         END AS d,
         CASE WHEN isnan(sales) THEN NULL ELSE sales END AS v
  FROM order_lines),
series AS (
  SELECT CAST(date_trunc('month', d) AS DATE) AS ds, coalesce(sum(v), 0) AS y
  FROM parsed WHERE d IS NOT NULL GROUP BY 1)
SELECT ds, false AS is_future FROM series
UNION ALL
SELECT CAST((SELECT max(ds) FROM series) + to_months(k) AS DATE), true FROM range(1, 7) r(k)
