-- Churn findings: overall level against 25%, then the contract type and the
-- payment method with the highest churn (smallest name on ties).
WITH lvl AS (SELECT avg(churn_value) * 100 AS pct FROM telco_customers),
rc AS (SELECT contract AS k, avg(churn_value) AS m FROM telco_customers
       WHERE contract IS NOT NULL GROUP BY contract ORDER BY m DESC, k ASC LIMIT 1),
rp AS (SELECT payment_method AS k, avg(churn_value) AS m FROM telco_customers
       WHERE payment_method IS NOT NULL GROUP BY payment_method ORDER BY m DESC, k ASC LIMIT 1),
f AS (
  SELECT 1 AS ord, 'churn_level' AS rule,
         CASE WHEN pct > 25 THEN 'warning' ELSE 'ok' END AS severity,
         CAST(NULL AS VARCHAR) AS subject, pct AS value,
         CASE WHEN pct > 25
              THEN 'Churn rate is ' || printf('%.1f', round_even(pct, 1))
                   || '%, above the 25% mark; retention needs attention.'
              ELSE 'Churn rate is ' || printf('%.1f', round_even(pct, 1))
                   || '%, within the 25% mark.' END AS message
  FROM lvl
  UNION ALL
  SELECT 2, 'riskiest_contract', 'warning', k, m,
         printf('%s: no other contract loses a larger share of its customers (%.1f%%).', k, round_even(m * 100, 1))
  FROM rc
  UNION ALL
  SELECT 3, 'riskiest_payment', 'warning', k, m,
         printf('%s: no other payment method loses a larger share of its customers (%.1f%%).', k, round_even(m * 100, 1))
  FROM rp)
SELECT CAST(row_number() OVER (ORDER BY ord) AS INTEGER) AS seq, rule, severity, subject,
       value, message
FROM f
