-- Churn rate for every non-null value of every service column.
WITH long AS (
  UNPIVOT (SELECT churn_value, phone_service, multiple_lines, internet_service,
                  online_security, online_backup, device_protection, tech_support,
                  streaming_tv, streaming_movies FROM telco_customers)
  ON phone_service, multiple_lines, internet_service, online_security, online_backup,
     device_protection, tech_support, streaming_tv, streaming_movies
  INTO NAME service VALUE value)
SELECT service, value, count(*) AS customers, CAST(sum(churn_value) AS BIGINT) AS churned,
       sum(churn_value) / count(*) AS churn_rate
FROM long GROUP BY service, value
