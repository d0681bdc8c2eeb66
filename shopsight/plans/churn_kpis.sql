-- Churn rate %, mean monthly charge and mean tenure (half-even, 2 places) and
-- the most frequent churn reason (smallest text on ties, 'N/A' when none).
WITH t AS (
  SELECT churn_value,
         CASE WHEN isnan(monthly_charges) THEN NULL ELSE monthly_charges END AS mc,
         tenure_months AS tm, churn_reason AS r
  FROM telco_customers),
rc AS (SELECT r, count(*) AS n FROM t WHERE r IS NOT NULL GROUP BY r)
SELECT round_even(avg(churn_value) * 100, 2) AS churn_rate_pct,
       round_even(avg(mc), 2) AS avg_monthly_charge,
       round_even(avg(tm), 2) AS avg_tenure_months,
       coalesce((SELECT r FROM rc ORDER BY n DESC, r ASC LIMIT 1), 'N/A') AS top_churn_reason
FROM t
