-- Churn drivers among customers whose monthly charge is above the exact 75th
-- percentile of monthly charges.
WITH t AS (
  SELECT quantile_cont(CASE WHEN isnan(monthly_charges) THEN NULL ELSE monthly_charges END, 0.75)
         AS threshold
  FROM telco_customers),
subset AS (SELECT telco_customers.* FROM telco_customers, t WHERE monthly_charges > t.threshold),
c AS (
SELECT 'count' AS column_name, 'churn_value' AS label, count(*) AS n, CASE WHEN count(*) >= 2 AND var_samp(x) > 0 AND var_samp(y) > 0 THEN greatest(-1.0, least(1.0, covar_samp(x, y) / sqrt(var_samp(x) * var_samp(y)))) END AS correlation FROM (SELECT CAST(count AS DOUBLE) AS x, CAST(churn_value AS DOUBLE) AS y FROM subset) WHERE x IS NOT NULL AND y IS NOT NULL
UNION ALL
SELECT 'latitude' AS column_name, 'churn_value' AS label, count(*) AS n, CASE WHEN count(*) >= 2 AND var_samp(x) > 0 AND var_samp(y) > 0 THEN greatest(-1.0, least(1.0, covar_samp(x, y) / sqrt(var_samp(x) * var_samp(y)))) END AS correlation FROM (SELECT CAST(CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS DOUBLE) AS x, CAST(churn_value AS DOUBLE) AS y FROM subset) WHERE x IS NOT NULL AND y IS NOT NULL
UNION ALL
SELECT 'longitude' AS column_name, 'churn_value' AS label, count(*) AS n, CASE WHEN count(*) >= 2 AND var_samp(x) > 0 AND var_samp(y) > 0 THEN greatest(-1.0, least(1.0, covar_samp(x, y) / sqrt(var_samp(x) * var_samp(y)))) END AS correlation FROM (SELECT CAST(CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS DOUBLE) AS x, CAST(churn_value AS DOUBLE) AS y FROM subset) WHERE x IS NOT NULL AND y IS NOT NULL
UNION ALL
SELECT 'tenure_months' AS column_name, 'churn_value' AS label, count(*) AS n, CASE WHEN count(*) >= 2 AND var_samp(x) > 0 AND var_samp(y) > 0 THEN greatest(-1.0, least(1.0, covar_samp(x, y) / sqrt(var_samp(x) * var_samp(y)))) END AS correlation FROM (SELECT CAST(tenure_months AS DOUBLE) AS x, CAST(churn_value AS DOUBLE) AS y FROM subset) WHERE x IS NOT NULL AND y IS NOT NULL
UNION ALL
SELECT 'monthly_charges' AS column_name, 'churn_value' AS label, count(*) AS n, CASE WHEN count(*) >= 2 AND var_samp(x) > 0 AND var_samp(y) > 0 THEN greatest(-1.0, least(1.0, covar_samp(x, y) / sqrt(var_samp(x) * var_samp(y)))) END AS correlation FROM (SELECT CAST(CASE WHEN isnan(monthly_charges) THEN NULL ELSE monthly_charges END AS DOUBLE) AS x, CAST(churn_value AS DOUBLE) AS y FROM subset) WHERE x IS NOT NULL AND y IS NOT NULL
UNION ALL
SELECT 'churn_score' AS column_name, 'churn_value' AS label, count(*) AS n, CASE WHEN count(*) >= 2 AND var_samp(x) > 0 AND var_samp(y) > 0 THEN greatest(-1.0, least(1.0, covar_samp(x, y) / sqrt(var_samp(x) * var_samp(y)))) END AS correlation FROM (SELECT CAST(churn_score AS DOUBLE) AS x, CAST(churn_value AS DOUBLE) AS y FROM subset) WHERE x IS NOT NULL AND y IS NOT NULL
UNION ALL
SELECT 'cltv' AS column_name, 'churn_value' AS label, count(*) AS n, CASE WHEN count(*) >= 2 AND var_samp(x) > 0 AND var_samp(y) > 0 THEN greatest(-1.0, least(1.0, covar_samp(x, y) / sqrt(var_samp(x) * var_samp(y)))) END AS correlation FROM (SELECT CAST(cltv AS DOUBLE) AS x, CAST(churn_value AS DOUBLE) AS y FROM subset) WHERE x IS NOT NULL AND y IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY abs(correlation) DESC, column_name ASC) AS INTEGER) AS rank,
       column_name, correlation, (SELECT threshold FROM t) AS threshold
FROM c WHERE correlation IS NOT NULL
ORDER BY rank LIMIT 3
