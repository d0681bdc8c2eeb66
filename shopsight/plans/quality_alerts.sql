-- Data-quality alerts for the churn export: duplicate rows, and constant,
-- unique, mostly missing and high-cardinality (text, over 50 values) columns.
WITH n AS (SELECT count(*) AS total FROM telco_customers),
d AS (SELECT count(*) AS k FROM (SELECT DISTINCT * FROM telco_customers)),
long AS (
  UNPIVOT (SELECT CAST(customer_id AS VARCHAR) AS customer_id, CAST(count AS VARCHAR) AS count, CAST(country AS VARCHAR) AS country, CAST(state AS VARCHAR) AS state, CAST(city AS VARCHAR) AS city, CAST(zip_code AS VARCHAR) AS zip_code, CAST(lat_long AS VARCHAR) AS lat_long, CAST(CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS VARCHAR) AS latitude, CAST(CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS VARCHAR) AS longitude, CAST(gender AS VARCHAR) AS gender, CAST(senior_citizen AS VARCHAR) AS senior_citizen, CAST(partner AS VARCHAR) AS partner, CAST(dependents AS VARCHAR) AS dependents, CAST(tenure_months AS VARCHAR) AS tenure_months, CAST(phone_service AS VARCHAR) AS phone_service, CAST(multiple_lines AS VARCHAR) AS multiple_lines, CAST(internet_service AS VARCHAR) AS internet_service, CAST(online_security AS VARCHAR) AS online_security, CAST(online_backup AS VARCHAR) AS online_backup, CAST(device_protection AS VARCHAR) AS device_protection, CAST(tech_support AS VARCHAR) AS tech_support, CAST(streaming_tv AS VARCHAR) AS streaming_tv, CAST(streaming_movies AS VARCHAR) AS streaming_movies, CAST(contract AS VARCHAR) AS contract, CAST(paperless_billing AS VARCHAR) AS paperless_billing, CAST(payment_method AS VARCHAR) AS payment_method, CAST(CASE WHEN isnan(monthly_charges) THEN NULL ELSE monthly_charges END AS VARCHAR) AS monthly_charges, CAST(total_charges AS VARCHAR) AS total_charges, CAST(churn_label AS VARCHAR) AS churn_label, CAST(churn_value AS VARCHAR) AS churn_value, CAST(churn_score AS VARCHAR) AS churn_score, CAST(cltv AS VARCHAR) AS cltv, CAST(churn_reason AS VARCHAR) AS churn_reason FROM telco_customers)
  ON customer_id, count, country, state, city, zip_code, lat_long, latitude, longitude, gender, senior_citizen, partner, dependents, tenure_months, phone_service, multiple_lines, internet_service, online_security, online_backup, device_protection, tech_support, streaming_tv, streaming_movies, contract, paperless_billing, payment_method, monthly_charges, total_charges, churn_label, churn_value, churn_score, cltv, churn_reason INTO NAME column_name VALUE value),
k AS (SELECT column_name, count(DISTINCT value) AS k FROM long GROUP BY column_name),
g AS (
SELECT 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS missing, 'string' AS t FROM telco_customers
UNION ALL
SELECT 'count' AS column_name, count(*) FILTER (WHERE count IS NULL) AS missing, 'bigint' AS t FROM telco_customers
UNION ALL
SELECT 'country' AS column_name, count(*) FILTER (WHERE country IS NULL) AS missing, 'string' AS t FROM telco_customers
UNION ALL
SELECT 'state' AS column_name, count(*) FILTER (WHERE state IS NULL) AS missing, 'string' AS t FROM telco_customers
UNION ALL
SELECT 'city' AS column_name, count(*) FILTER (WHERE city IS NULL) AS missing, 'string' AS t FROM telco_customers
UNION ALL
SELECT 'zip_code' AS column_name, count(*) FILTER (WHERE zip_code IS NULL) AS missing, 'string' AS t FROM telco_customers
UNION ALL
SELECT 'lat_long' AS column_name, count(*) FILTER (WHERE lat_long IS NULL) AS missing, 'string' AS t FROM telco_customers
UNION ALL
SELECT 'latitude' AS column_name, count(*) FILTER (WHERE CASE WHEN isnan(latitude) THEN NULL ELSE latitude END IS NULL) AS missing, 'double' AS t FROM telco_customers
UNION ALL
SELECT 'longitude' AS column_name, count(*) FILTER (WHERE CASE WHEN isnan(longitude) THEN NULL ELSE longitude END IS NULL) AS missing, 'double' AS t FROM telco_customers
UNION ALL
SELECT 'gender' AS column_name, count(*) FILTER (WHERE gender IS NULL) AS missing, 'string' AS t FROM telco_customers
UNION ALL
SELECT 'senior_citizen' AS column_name, count(*) FILTER (WHERE senior_citizen IS NULL) AS missing, 'string' AS t FROM telco_customers
UNION ALL
SELECT 'partner' AS column_name, count(*) FILTER (WHERE partner IS NULL) AS missing, 'string' AS t FROM telco_customers
UNION ALL
SELECT 'dependents' AS column_name, count(*) FILTER (WHERE dependents IS NULL) AS missing, 'string' AS t FROM telco_customers
UNION ALL
SELECT 'tenure_months' AS column_name, count(*) FILTER (WHERE tenure_months IS NULL) AS missing, 'bigint' AS t FROM telco_customers
UNION ALL
SELECT 'phone_service' AS column_name, count(*) FILTER (WHERE phone_service IS NULL) AS missing, 'string' AS t FROM telco_customers
UNION ALL
SELECT 'multiple_lines' AS column_name, count(*) FILTER (WHERE multiple_lines IS NULL) AS missing, 'string' AS t FROM telco_customers
UNION ALL
SELECT 'internet_service' AS column_name, count(*) FILTER (WHERE internet_service IS NULL) AS missing, 'string' AS t FROM telco_customers
UNION ALL
SELECT 'online_security' AS column_name, count(*) FILTER (WHERE online_security IS NULL) AS missing, 'string' AS t FROM telco_customers
UNION ALL
SELECT 'online_backup' AS column_name, count(*) FILTER (WHERE online_backup IS NULL) AS missing, 'string' AS t FROM telco_customers
UNION ALL
SELECT 'device_protection' AS column_name, count(*) FILTER (WHERE device_protection IS NULL) AS missing, 'string' AS t FROM telco_customers
UNION ALL
SELECT 'tech_support' AS column_name, count(*) FILTER (WHERE tech_support IS NULL) AS missing, 'string' AS t FROM telco_customers
UNION ALL
SELECT 'streaming_tv' AS column_name, count(*) FILTER (WHERE streaming_tv IS NULL) AS missing, 'string' AS t FROM telco_customers
UNION ALL
SELECT 'streaming_movies' AS column_name, count(*) FILTER (WHERE streaming_movies IS NULL) AS missing, 'string' AS t FROM telco_customers
UNION ALL
SELECT 'contract' AS column_name, count(*) FILTER (WHERE contract IS NULL) AS missing, 'string' AS t FROM telco_customers
UNION ALL
SELECT 'paperless_billing' AS column_name, count(*) FILTER (WHERE paperless_billing IS NULL) AS missing, 'string' AS t FROM telco_customers
UNION ALL
SELECT 'payment_method' AS column_name, count(*) FILTER (WHERE payment_method IS NULL) AS missing, 'string' AS t FROM telco_customers
UNION ALL
SELECT 'monthly_charges' AS column_name, count(*) FILTER (WHERE CASE WHEN isnan(monthly_charges) THEN NULL ELSE monthly_charges END IS NULL) AS missing, 'double' AS t FROM telco_customers
UNION ALL
SELECT 'total_charges' AS column_name, count(*) FILTER (WHERE total_charges IS NULL) AS missing, 'string' AS t FROM telco_customers
UNION ALL
SELECT 'churn_label' AS column_name, count(*) FILTER (WHERE churn_label IS NULL) AS missing, 'string' AS t FROM telco_customers
UNION ALL
SELECT 'churn_value' AS column_name, count(*) FILTER (WHERE churn_value IS NULL) AS missing, 'bigint' AS t FROM telco_customers
UNION ALL
SELECT 'churn_score' AS column_name, count(*) FILTER (WHERE churn_score IS NULL) AS missing, 'bigint' AS t FROM telco_customers
UNION ALL
SELECT 'cltv' AS column_name, count(*) FILTER (WHERE cltv IS NULL) AS missing, 'bigint' AS t FROM telco_customers
UNION ALL
SELECT 'churn_reason' AS column_name, count(*) FILTER (WHERE churn_reason IS NULL) AS missing, 'string' AS t FROM telco_customers),
cols AS (SELECT g.column_name, g.missing, g.t, coalesce(k.k, 0) AS k, n.total
         FROM g LEFT JOIN k ON g.column_name = k.column_name, n)
SELECT 'duplicate_rows' AS alert, CAST(NULL AS VARCHAR) AS column_name,
       CAST(n.total - d.k AS DOUBLE) AS value
FROM n, d WHERE n.total - d.k > 0
UNION ALL SELECT 'constant', column_name, 1.0 FROM cols WHERE k = 1
UNION ALL SELECT 'unique', column_name, CAST(k AS DOUBLE) FROM cols WHERE missing = 0 AND k = total
UNION ALL SELECT 'mostly_missing', column_name, missing / total FROM cols WHERE missing / total > 0.5
UNION ALL SELECT 'high_cardinality', column_name, CAST(k AS DOUBLE) FROM cols WHERE t = 'string' AND k > 50
