-- Order-line text columns with gaps filled by the column's most frequent
-- value (smallest text on ties).
WITH long AS (
  UNPIVOT (SELECT order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment, country, city, state, postal_code, region, product_id, category, sub_category, product_name FROM order_lines)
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
       coalesce(product_name, (SELECT mode FROM modes WHERE column_name = 'product_name')) AS product_name
FROM order_lines
