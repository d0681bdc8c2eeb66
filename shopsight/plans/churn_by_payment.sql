-- Churn rate per payment method, as a fraction and as a percentage.
SELECT payment_method, count(*) AS customers, avg(churn_value) AS churn_rate,
       avg(churn_value) * 100 AS churn_pct
FROM telco_customers WHERE payment_method IS NOT NULL GROUP BY payment_method
