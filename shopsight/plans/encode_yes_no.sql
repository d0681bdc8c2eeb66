-- Customer Yes/No text columns as 1/0 flags; any other value becomes NULL.
SELECT customer_id,
       CAST(CASE senior_citizen WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS BIGINT) AS senior_citizen,
       CAST(CASE partner WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS BIGINT) AS partner,
       CAST(CASE dependents WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS BIGINT) AS dependents,
       CAST(CASE phone_service WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS BIGINT) AS phone_service,
       CAST(CASE multiple_lines WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS BIGINT) AS multiple_lines,
       CAST(CASE internet_service WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS BIGINT) AS internet_service,
       CAST(CASE online_security WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS BIGINT) AS online_security,
       CAST(CASE online_backup WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS BIGINT) AS online_backup,
       CAST(CASE device_protection WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS BIGINT) AS device_protection,
       CAST(CASE tech_support WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS BIGINT) AS tech_support,
       CAST(CASE streaming_tv WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS BIGINT) AS streaming_tv,
       CAST(CASE streaming_movies WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS BIGINT) AS streaming_movies,
       CAST(CASE paperless_billing WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS BIGINT) AS paperless_billing,
       CAST(CASE churn_label WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS BIGINT) AS churn_label
FROM telco_customers
