-- Monthly charges of current customers, and the part that each model's latest
-- score expects to lose, per contract and payment method.
WITH customers AS (
  SELECT DISTINCT customer_id, contract, payment_method, monthly_charges
  FROM telco_customers
  WHERE churn_value = 0 AND contract IS NOT NULL AND payment_method IS NOT NULL
    AND monthly_charges IS NOT NULL AND NOT isnan(monthly_charges)),
latest AS (
  SELECT model_name, customer_id, score FROM churn_scores
  WHERE score IS NOT NULL AND NOT isnan(score)
  QUALIFY row_number() OVER (PARTITION BY model_name, customer_id
                             ORDER BY scored_at DESC, score_id DESC) = 1)
SELECT model_name, contract, payment_method, count(*) AS customers,
       sum(monthly_charges) AS monthly_revenue,
       sum(monthly_charges * score) AS revenue_at_risk
FROM latest JOIN customers USING (customer_id)
GROUP BY ALL
