-- Order lines whose day-first order date parses, with the parsed date.
WITH p AS (
  SELECT row_id, order_id,
         CAST(CASE
           WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
             THEN try_strptime(order_date, '%d/%m/%Y')
           WHEN regexp_full_match(order_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
             THEN try_strptime(order_date, '%d-%m-%Y')
           WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN try_strptime(order_date, '%Y-%m-%d')
         END AS DATE) AS order_date
  FROM order_lines)
SELECT row_id, order_id, order_date FROM p WHERE order_date IS NOT NULL
