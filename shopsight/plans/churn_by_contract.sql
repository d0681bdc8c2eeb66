-- Churn rate per contract value, as a fraction and as a percentage.
SELECT contract, count(*) AS customers, avg(churn_value) AS churn_rate,
       avg(churn_value) * 100 AS churn_pct
FROM telco_customers WHERE contract IS NOT NULL GROUP BY contract
