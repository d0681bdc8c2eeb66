-- Mean sales and mean profit per line for the categories Electronics and Office.
SELECT category, count(*) AS n_lines,
       avg(CASE WHEN isnan(sales) THEN NULL ELSE sales END) AS mean_sales,
       avg(CASE WHEN isnan(profit) THEN NULL ELSE profit END) AS mean_profit
FROM order_lines WHERE category IN ('Electronics', 'Office') GROUP BY category
