-- The churn export with its all-integer text column (zip_code) made numeric;
-- total_charges stays text because of its one-space blanks.
SELECT customer_id,
       count,
       country,
       state,
       city,
       CAST(zip_code AS BIGINT) AS zip_code,
       lat_long,
       latitude,
       longitude,
       gender,
       senior_citizen,
       partner,
       dependents,
       tenure_months,
       phone_service,
       multiple_lines,
       internet_service,
       online_security,
       online_backup,
       device_protection,
       tech_support,
       streaming_tv,
       streaming_movies,
       contract,
       paperless_billing,
       payment_method,
       monthly_charges,
       total_charges,
       churn_label,
       churn_value,
       churn_score,
       cltv,
       churn_reason
FROM telco_customers
