-- Order-line measures with gaps (NULL or NaN) filled by the exact median.
WITH b AS (
  SELECT row_id, CASE WHEN isnan(sales) THEN NULL ELSE sales END AS sales, CAST(quantity AS DOUBLE) AS quantity,
         CASE WHEN isnan(discount) THEN NULL ELSE discount END AS discount, CASE WHEN isnan(profit) THEN NULL ELSE profit END AS profit
  FROM order_lines),
m AS (SELECT median(sales) AS sales, median(quantity) AS quantity,
             median(discount) AS discount, median(profit) AS profit FROM b)
SELECT b.row_id,
       coalesce(b.sales, m.sales) AS sales,
       coalesce(b.quantity, m.quantity) AS quantity,
       coalesce(b.discount, m.discount) AS discount,
       coalesce(b.profit, m.profit) AS profit
FROM b, m
