-- Actual and forecast sales per month in long form.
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
  FROM parsed WHERE d IS NOT NULL GROUP BY 1),
first AS (SELECT min(ds) AS f, count(*) AS n FROM series),
obs AS (
  SELECT s.ds, s.y, (year(s.ds) * 12 + month(s.ds)) - (year(first.f) * 12 + month(first.f)) AS t,
         month(s.ds) AS m, first.n
  FROM series s, first),
fit AS (SELECT regr_slope(y, t) AS b, regr_intercept(y, t) AS a FROM obs),
res AS (SELECT obs.*, y - (fit.a + fit.b * t) AS r FROM obs, fit),
season AS (SELECT m, avg(r) AS s FROM res WHERE n >= 24 GROUP BY m),
spread AS (
  SELECT stddev_samp(res.r - coalesce(season.s, 0)) AS sd
  FROM res LEFT JOIN season ON res.m = season.m),
cal AS (
  SELECT ds FROM series
  UNION ALL
  SELECT CAST((SELECT max(ds) FROM series) + to_months(k) AS DATE) FROM range(1, 7) r(k)),
fc AS (
  SELECT cal.ds,
         CASE WHEN first.n >= 2 THEN fit.a + fit.b * ((year(cal.ds) * 12 + month(cal.ds))
              - (year(first.f) * 12 + month(first.f))) + coalesce(season.s, 0) END AS yhat,
         CASE WHEN first.n >= 2 THEN 1.2816 * spread.sd END AS band
  FROM cal CROSS JOIN first CROSS JOIN fit CROSS JOIN spread
  LEFT JOIN season ON month(cal.ds) = season.m),
forecast AS (SELECT ds, yhat, yhat - band AS yhat_lower, yhat + band AS yhat_upper FROM fc),
merged AS (
  SELECT s.ds, s.y, f.yhat, f.yhat_lower, f.yhat_upper,
         coalesce(s.y < f.yhat_lower OR s.y > f.yhat_upper, false) AS anomaly
  FROM series s LEFT JOIN forecast f ON s.ds = f.ds)
SELECT ds, 'y' AS type, y AS sales FROM merged
UNION ALL SELECT ds, 'yhat', yhat FROM merged
ORDER BY ds, type
