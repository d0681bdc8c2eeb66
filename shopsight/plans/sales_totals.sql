-- Total sales and profit and mean discount % (half-even, 2 places).
SELECT round_even(coalesce(sum(CASE WHEN isnan(sales) THEN NULL ELSE sales END), 0), 2) AS total_sales,
       round_even(coalesce(sum(CASE WHEN isnan(profit) THEN NULL ELSE profit END), 0), 2) AS total_profit,
       round_even(avg(CASE WHEN isnan(discount) THEN NULL ELSE discount END) * 100, 2) AS avg_discount_pct
FROM order_lines
