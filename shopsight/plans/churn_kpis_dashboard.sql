-- The churn figures after generic cleaning: commas deleted, numeric gaps at
-- exact medians, text gaps at modes (smallest text on ties).
WITH t AS (
  SELECT churn_value,
         CASE WHEN isnan(monthly_charges) THEN NULL ELSE monthly_charges END AS mc,
         CAST(tenure_months AS DOUBLE) AS tm, replace(churn_reason, ',', '') AS r
  FROM telco_customers),
med AS (SELECT median(mc) AS mc, median(tm) AS tm FROM t),
rc AS (SELECT r, count(*) AS n FROM t WHERE r IS NOT NULL GROUP BY r),
filled AS (
  SELECT t.churn_value, coalesce(t.mc, med.mc) AS mc, coalesce(t.tm, med.tm) AS tm,
         coalesce(t.r, (SELECT r FROM rc ORDER BY n DESC, r ASC LIMIT 1)) AS r
  FROM t, med),
rc2 AS (SELECT r, count(*) AS n FROM filled WHERE r IS NOT NULL GROUP BY r)
SELECT round_even(avg(churn_value) * 100, 2) AS churn_rate_pct,
       round_even(avg(mc), 2) AS avg_monthly_charge,
       round_even(avg(tm), 2) AS avg_tenure_months,
       coalesce((SELECT r FROM rc2 ORDER BY n DESC, r ASC LIMIT 1), 'N/A') AS top_churn_reason
FROM filled
