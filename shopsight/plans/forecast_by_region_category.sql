-- Linear monthly sales forecast with an 80% band for every (region, category)
-- series: trend on the month number plus calendar-month mean residuals when a
-- series has 24 months or more.
WITH parsed AS (
  SELECT region, category,
         CASE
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
  SELECT region, category, CAST(date_trunc('month', d) AS DATE) AS ds, coalesce(sum(v), 0) AS y
  FROM parsed WHERE d IS NOT NULL AND region IS NOT NULL AND category IS NOT NULL
  GROUP BY 1, 2, 3),
first AS (SELECT region, category, min(ds) AS f, max(ds) AS l, count(*) AS n
          FROM series GROUP BY 1, 2),
obs AS (
  SELECT s.region, s.category, s.ds, s.y, first.n,
         (year(s.ds) * 12 + month(s.ds)) - (year(first.f) * 12 + month(first.f)) AS t,
         month(s.ds) AS m
  FROM series s JOIN first USING (region, category)),
fit AS (SELECT region, category, regr_slope(y, t) AS b, regr_intercept(y, t) AS a
        FROM obs GROUP BY 1, 2),
res AS (SELECT obs.*, y - (fit.a + fit.b * t) AS r FROM obs JOIN fit USING (region, category)),
season AS (SELECT region, category, m, avg(r) AS s FROM res WHERE n >= 24 GROUP BY 1, 2, 3),
spread AS (
  SELECT res.region, res.category, stddev_samp(res.r - coalesce(season.s, 0)) AS sd
  FROM res LEFT JOIN season USING (region, category, m) GROUP BY 1, 2),
cal AS (
  SELECT region, category, ds FROM series
  UNION ALL
  SELECT region, category, CAST(l + to_months(k) AS DATE) FROM first, range(1, 7) r(k)),
fc AS (
  SELECT cal.region, cal.category, cal.ds,
         CASE WHEN first.n >= 2 THEN fit.a + fit.b * ((year(cal.ds) * 12 + month(cal.ds))
              - (year(first.f) * 12 + month(first.f))) + coalesce(season.s, 0) END AS yhat,
         CASE WHEN first.n >= 2 THEN 1.2816 * spread.sd END AS band
  FROM cal JOIN first USING (region, category) JOIN fit USING (region, category)
  JOIN spread USING (region, category)
  LEFT JOIN season ON season.region = cal.region AND season.category = cal.category
                  AND season.m = month(cal.ds))
SELECT region, category, ds, yhat, yhat - band AS yhat_lower, yhat + band AS yhat_upper FROM fc
