-- Recipe C feature table in long form: no leaking score columns, coerced
-- charges, rows with any missing numeric input left out, and an indicator row
-- for every text value but each column's smallest (levels over all rows).
WITH typed AS (
  SELECT *,
         CAST(count AS DOUBLE) AS count_n,
         CASE WHEN regexp_full_match(regexp_replace(zip_code, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(zip_code, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS zip_code_n,
         CASE WHEN isnan(latitude) THEN NULL ELSE CAST(latitude AS DOUBLE) END AS latitude_n,
         CASE WHEN isnan(longitude) THEN NULL ELSE CAST(longitude AS DOUBLE) END AS longitude_n,
         CAST(tenure_months AS DOUBLE) AS tenure_months_n,
         CASE WHEN isnan(monthly_charges) THEN NULL ELSE CAST(monthly_charges AS DOUBLE) END AS monthly_charges_n,
         CASE WHEN regexp_full_match(regexp_replace(total_charges, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(total_charges, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS total_charges_n
  FROM telco_customers),
complete AS (SELECT * FROM typed WHERE count_n IS NOT NULL AND zip_code_n IS NOT NULL AND latitude_n IS NOT NULL AND longitude_n IS NOT NULL AND tenure_months_n IS NOT NULL AND monthly_charges_n IS NOT NULL AND total_charges_n IS NOT NULL)
SELECT customer_id, 'count' AS feature, count_n AS value, churn_value AS label FROM complete
UNION ALL
SELECT customer_id, 'zip_code' AS feature, zip_code_n AS value, churn_value AS label FROM complete
UNION ALL
SELECT customer_id, 'latitude' AS feature, latitude_n AS value, churn_value AS label FROM complete
UNION ALL
SELECT customer_id, 'longitude' AS feature, longitude_n AS value, churn_value AS label FROM complete
UNION ALL
SELECT customer_id, 'tenure_months' AS feature, tenure_months_n AS value, churn_value AS label FROM complete
UNION ALL
SELECT customer_id, 'monthly_charges' AS feature, monthly_charges_n AS value, churn_value AS label FROM complete
UNION ALL
SELECT customer_id, 'total_charges' AS feature, total_charges_n AS value, churn_value AS label FROM complete
UNION ALL
SELECT customer_id, 'country_' || country AS feature, 1.0 AS value, churn_value AS label FROM complete WHERE country IS NOT NULL AND country <> (SELECT min(country) FROM telco_customers)
UNION ALL
SELECT customer_id, 'state_' || state AS feature, 1.0 AS value, churn_value AS label FROM complete WHERE state IS NOT NULL AND state <> (SELECT min(state) FROM telco_customers)
UNION ALL
SELECT customer_id, 'city_' || city AS feature, 1.0 AS value, churn_value AS label FROM complete WHERE city IS NOT NULL AND city <> (SELECT min(city) FROM telco_customers)
UNION ALL
SELECT customer_id, 'gender_' || gender AS feature, 1.0 AS value, churn_value AS label FROM complete WHERE gender IS NOT NULL AND gender <> (SELECT min(gender) FROM telco_customers)
UNION ALL
SELECT customer_id, 'senior_citizen_' || senior_citizen AS feature, 1.0 AS value, churn_value AS label FROM complete WHERE senior_citizen IS NOT NULL AND senior_citizen <> (SELECT min(senior_citizen) FROM telco_customers)
UNION ALL
SELECT customer_id, 'partner_' || partner AS feature, 1.0 AS value, churn_value AS label FROM complete WHERE partner IS NOT NULL AND partner <> (SELECT min(partner) FROM telco_customers)
UNION ALL
SELECT customer_id, 'dependents_' || dependents AS feature, 1.0 AS value, churn_value AS label FROM complete WHERE dependents IS NOT NULL AND dependents <> (SELECT min(dependents) FROM telco_customers)
UNION ALL
SELECT customer_id, 'phone_service_' || phone_service AS feature, 1.0 AS value, churn_value AS label FROM complete WHERE phone_service IS NOT NULL AND phone_service <> (SELECT min(phone_service) FROM telco_customers)
UNION ALL
SELECT customer_id, 'multiple_lines_' || multiple_lines AS feature, 1.0 AS value, churn_value AS label FROM complete WHERE multiple_lines IS NOT NULL AND multiple_lines <> (SELECT min(multiple_lines) FROM telco_customers)
UNION ALL
SELECT customer_id, 'internet_service_' || internet_service AS feature, 1.0 AS value, churn_value AS label FROM complete WHERE internet_service IS NOT NULL AND internet_service <> (SELECT min(internet_service) FROM telco_customers)
UNION ALL
SELECT customer_id, 'online_security_' || online_security AS feature, 1.0 AS value, churn_value AS label FROM complete WHERE online_security IS NOT NULL AND online_security <> (SELECT min(online_security) FROM telco_customers)
UNION ALL
SELECT customer_id, 'online_backup_' || online_backup AS feature, 1.0 AS value, churn_value AS label FROM complete WHERE online_backup IS NOT NULL AND online_backup <> (SELECT min(online_backup) FROM telco_customers)
UNION ALL
SELECT customer_id, 'device_protection_' || device_protection AS feature, 1.0 AS value, churn_value AS label FROM complete WHERE device_protection IS NOT NULL AND device_protection <> (SELECT min(device_protection) FROM telco_customers)
UNION ALL
SELECT customer_id, 'tech_support_' || tech_support AS feature, 1.0 AS value, churn_value AS label FROM complete WHERE tech_support IS NOT NULL AND tech_support <> (SELECT min(tech_support) FROM telco_customers)
UNION ALL
SELECT customer_id, 'streaming_tv_' || streaming_tv AS feature, 1.0 AS value, churn_value AS label FROM complete WHERE streaming_tv IS NOT NULL AND streaming_tv <> (SELECT min(streaming_tv) FROM telco_customers)
UNION ALL
SELECT customer_id, 'streaming_movies_' || streaming_movies AS feature, 1.0 AS value, churn_value AS label FROM complete WHERE streaming_movies IS NOT NULL AND streaming_movies <> (SELECT min(streaming_movies) FROM telco_customers)
UNION ALL
SELECT customer_id, 'contract_' || contract AS feature, 1.0 AS value, churn_value AS label FROM complete WHERE contract IS NOT NULL AND contract <> (SELECT min(contract) FROM telco_customers)
UNION ALL
SELECT customer_id, 'paperless_billing_' || paperless_billing AS feature, 1.0 AS value, churn_value AS label FROM complete WHERE paperless_billing IS NOT NULL AND paperless_billing <> (SELECT min(paperless_billing) FROM telco_customers)
UNION ALL
SELECT customer_id, 'payment_method_' || payment_method AS feature, 1.0 AS value, churn_value AS label FROM complete WHERE payment_method IS NOT NULL AND payment_method <> (SELECT min(payment_method) FROM telco_customers)
