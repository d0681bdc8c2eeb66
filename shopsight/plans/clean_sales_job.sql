-- Generic cleaning of the order lines: commas deleted from text, measure gaps
-- filled by exact medians, text gaps by modes taken after the comma removal.
WITH s AS (
  SELECT row_id,
         replace(order_id, ',', '') AS order_id,
         replace(order_date, ',', '') AS order_date,
         replace(ship_date, ',', '') AS ship_date,
         replace(ship_mode, ',', '') AS ship_mode,
         replace(customer_id, ',', '') AS customer_id,
         replace(customer_name, ',', '') AS customer_name,
         replace(segment, ',', '') AS segment,
         replace(country, ',', '') AS country,
         replace(city, ',', '') AS city,
         replace(state, ',', '') AS state,
         replace(postal_code, ',', '') AS postal_code,
         replace(region, ',', '') AS region,
         replace(product_id, ',', '') AS product_id,
         replace(category, ',', '') AS category,
         replace(sub_category, ',', '') AS sub_category,
         replace(product_name, ',', '') AS product_name,
         CAST(CASE WHEN isnan(sales) THEN NULL ELSE sales END AS DOUBLE) AS sales,
         CAST(quantity AS DOUBLE) AS quantity,
         CAST(CASE WHEN isnan(discount) THEN NULL ELSE discount END AS DOUBLE) AS discount,
         CAST(CASE WHEN isnan(profit) THEN NULL ELSE profit END AS DOUBLE) AS profit,
         ingested_at
  FROM order_lines),
med AS (SELECT median(sales) AS sales, median(quantity) AS quantity,
               median(discount) AS discount, median(profit) AS profit FROM s),
long AS (
  UNPIVOT (SELECT order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment, country, city, state, postal_code, region, product_id, category, sub_category, product_name FROM s)
  ON order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment, country, city, state, postal_code, region, product_id, category, sub_category, product_name INTO NAME column_name VALUE value),
counts AS (SELECT column_name, value, count(*) AS n FROM long GROUP BY column_name, value),
modes AS (
  SELECT column_name, value AS mode FROM (
    SELECT column_name, value,
           row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value ASC) AS rn
    FROM counts) WHERE rn = 1)
SELECT row_id,
       coalesce(order_id, (SELECT mode FROM modes WHERE column_name = 'order_id')) AS order_id,
       coalesce(order_date, (SELECT mode FROM modes WHERE column_name = 'order_date')) AS order_date,
       coalesce(ship_date, (SELECT mode FROM modes WHERE column_name = 'ship_date')) AS ship_date,
       coalesce(ship_mode, (SELECT mode FROM modes WHERE column_name = 'ship_mode')) AS ship_mode,
       coalesce(customer_id, (SELECT mode FROM modes WHERE column_name = 'customer_id')) AS customer_id,
       coalesce(customer_name, (SELECT mode FROM modes WHERE column_name = 'customer_name')) AS customer_name,
       coalesce(segment, (SELECT mode FROM modes WHERE column_name = 'segment')) AS segment,
       coalesce(country, (SELECT mode FROM modes WHERE column_name = 'country')) AS country,
       coalesce(city, (SELECT mode FROM modes WHERE column_name = 'city')) AS city,
       coalesce(state, (SELECT mode FROM modes WHERE column_name = 'state')) AS state,
       coalesce(postal_code, (SELECT mode FROM modes WHERE column_name = 'postal_code')) AS postal_code,
       coalesce(region, (SELECT mode FROM modes WHERE column_name = 'region')) AS region,
       coalesce(product_id, (SELECT mode FROM modes WHERE column_name = 'product_id')) AS product_id,
       coalesce(category, (SELECT mode FROM modes WHERE column_name = 'category')) AS category,
       coalesce(sub_category, (SELECT mode FROM modes WHERE column_name = 'sub_category')) AS sub_category,
       coalesce(product_name, (SELECT mode FROM modes WHERE column_name = 'product_name')) AS product_name,
       coalesce(sales, (SELECT sales FROM med)) AS sales,
       coalesce(quantity, (SELECT quantity FROM med)) AS quantity,
       coalesce(discount, (SELECT discount FROM med)) AS discount,
       coalesce(profit, (SELECT profit FROM med)) AS profit,
       ingested_at
FROM s
