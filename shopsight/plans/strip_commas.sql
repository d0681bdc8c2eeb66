-- Order lines with every comma deleted from every text column.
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
       sales,
       quantity,
       discount,
       profit,
       ingested_at
FROM order_lines
