-- Churn-specific cleaning: lat_long dropped, blank charges to 0, Yes/No
-- columns to flags, missing reasons to 'Unknown', all-integer text to numbers.
SELECT customer_id,
       count,
       country,
       state,
       city,
       CAST(zip_code AS BIGINT) AS zip_code,
       latitude,
       longitude,
       gender,
       CAST(CASE senior_citizen WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS BIGINT) AS senior_citizen,
       CAST(CASE partner WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS BIGINT) AS partner,
       CAST(CASE dependents WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS BIGINT) AS dependents,
       tenure_months,
       CAST(CASE phone_service WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS BIGINT) AS phone_service,
       CAST(CASE multiple_lines WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS BIGINT) AS multiple_lines,
       CAST(CASE internet_service WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS BIGINT) AS internet_service,
       CAST(CASE online_security WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS BIGINT) AS online_security,
       CAST(CASE online_backup WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS BIGINT) AS online_backup,
       CAST(CASE device_protection WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS BIGINT) AS device_protection,
       CAST(CASE tech_support WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS BIGINT) AS tech_support,
       CAST(CASE streaming_tv WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS BIGINT) AS streaming_tv,
       CAST(CASE streaming_movies WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS BIGINT) AS streaming_movies,
       contract,
       CAST(CASE paperless_billing WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS BIGINT) AS paperless_billing,
       payment_method,
       monthly_charges,
       CASE WHEN total_charges = ' ' THEN 0.0 ELSE CAST(total_charges AS DOUBLE) END AS total_charges,
       CAST(CASE churn_label WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS BIGINT) AS churn_label,
       churn_value,
       churn_score,
       cltv,
       coalesce(churn_reason, 'Unknown') AS churn_reason
FROM telco_customers
