-- A never-null churn flag: 1 exactly when the label is 'Yes'.
SELECT customer_id, CAST(coalesce(churn_label = 'Yes', false) AS INTEGER) AS churn_flag
FROM telco_customers
