-- Churned count, customers and churn rate per (contract, payment method).
SELECT contract, payment_method, CAST(sum(churn_value) AS BIGINT) AS churned,
       count(*) AS customers, sum(churn_value) / count(*) AS churn_rate
FROM telco_customers
WHERE contract IS NOT NULL AND payment_method IS NOT NULL
GROUP BY contract, payment_method
