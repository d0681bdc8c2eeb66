-- The ten most frequent values of every churn-export text column (count
-- descending, then value), with their share of all rows.
WITH long AS (
  UNPIVOT (SELECT customer_id, country, state, city, zip_code, lat_long, gender, senior_citizen, partner, dependents, phone_service, multiple_lines, internet_service, online_security, online_backup, device_protection, tech_support, streaming_tv, streaming_movies, contract, paperless_billing, payment_method, total_charges, churn_label, churn_reason FROM telco_customers)
  ON customer_id, country, state, city, zip_code, lat_long, gender, senior_citizen, partner, dependents, phone_service, multiple_lines, internet_service, online_security, online_backup, device_protection, tech_support, streaming_tv, streaming_movies, contract, paperless_billing, payment_method, total_charges, churn_label, churn_reason INTO NAME column_name VALUE value),
counts AS (SELECT column_name, value, count(*) AS n FROM long GROUP BY column_name, value),
ranked AS (
  SELECT column_name, value, n,
         row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value ASC) AS rk
  FROM counts)
SELECT column_name, CAST(rk AS INTEGER) AS rank, value, n AS count,
       n / (SELECT count(*) FROM telco_customers) AS share
FROM ranked WHERE rk <= 10
