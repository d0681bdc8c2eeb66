-- The most frequent churn reason (smallest on ties), 'N/A' when none.
SELECT coalesce((SELECT churn_reason FROM telco_customers WHERE churn_reason IS NOT NULL
                 GROUP BY churn_reason ORDER BY count(*) DESC, churn_reason ASC LIMIT 1),
                'N/A') AS top_churn_reason
