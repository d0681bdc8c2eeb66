-- Recipe A feature table in long form: generic cleaning (commas deleted,
-- numeric gaps at exact medians, text gaps at modes), coerced charges, zero
-- fills, and an indicator row for every text value but each column's smallest.
WITH s AS (
  SELECT replace(customer_id, ',', '') AS customer_id,
         CAST(count AS DOUBLE) AS count,
         replace(country, ',', '') AS country,
         replace(state, ',', '') AS state,
         replace(city, ',', '') AS city,
         replace(zip_code, ',', '') AS zip_code,
         replace(lat_long, ',', '') AS lat_long,
         CAST(CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS DOUBLE) AS latitude,
         CAST(CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS DOUBLE) AS longitude,
         replace(gender, ',', '') AS gender,
         replace(senior_citizen, ',', '') AS senior_citizen,
         replace(partner, ',', '') AS partner,
         replace(dependents, ',', '') AS dependents,
         CAST(tenure_months AS DOUBLE) AS tenure_months,
         replace(phone_service, ',', '') AS phone_service,
         replace(multiple_lines, ',', '') AS multiple_lines,
         replace(internet_service, ',', '') AS internet_service,
         replace(online_security, ',', '') AS online_security,
         replace(online_backup, ',', '') AS online_backup,
         replace(device_protection, ',', '') AS device_protection,
         replace(tech_support, ',', '') AS tech_support,
         replace(streaming_tv, ',', '') AS streaming_tv,
         replace(streaming_movies, ',', '') AS streaming_movies,
         replace(contract, ',', '') AS contract,
         replace(paperless_billing, ',', '') AS paperless_billing,
         replace(payment_method, ',', '') AS payment_method,
         CAST(CASE WHEN isnan(monthly_charges) THEN NULL ELSE monthly_charges END AS DOUBLE) AS monthly_charges,
         replace(total_charges, ',', '') AS total_charges,
         replace(churn_label, ',', '') AS churn_label,
         CAST(churn_value AS DOUBLE) AS churn_value,
         CAST(churn_score AS DOUBLE) AS churn_score,
         CAST(cltv AS DOUBLE) AS cltv,
         replace(churn_reason, ',', '') AS churn_reason
  FROM telco_customers),
med AS (SELECT median(count) AS count, median(latitude) AS latitude, median(longitude) AS longitude, median(tenure_months) AS tenure_months, median(monthly_charges) AS monthly_charges, median(churn_value) AS churn_value, median(churn_score) AS churn_score, median(cltv) AS cltv FROM s),
long AS (UNPIVOT (SELECT customer_id, country, state, city, zip_code, lat_long, gender, senior_citizen, partner, dependents, phone_service, multiple_lines, internet_service, online_security, online_backup, device_protection, tech_support, streaming_tv, streaming_movies, contract, paperless_billing, payment_method, total_charges, churn_label, churn_reason FROM s) ON customer_id, country, state, city, zip_code, lat_long, gender, senior_citizen, partner, dependents, phone_service, multiple_lines, internet_service, online_security, online_backup, device_protection, tech_support, streaming_tv, streaming_movies, contract, paperless_billing, payment_method, total_charges, churn_label, churn_reason INTO NAME column_name VALUE value),
counts AS (SELECT column_name, value, count(*) AS n FROM long GROUP BY column_name, value),
modes AS (
  SELECT column_name, value AS mode FROM (
    SELECT column_name, value,
           row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value ASC) AS rn
    FROM counts) WHERE rn = 1),
cleaned AS (
  SELECT coalesce(s.customer_id, (SELECT mode FROM modes WHERE column_name = 'customer_id')) AS customer_id,
         coalesce(s.count, med.count) AS count,
         coalesce(s.country, (SELECT mode FROM modes WHERE column_name = 'country')) AS country,
         coalesce(s.state, (SELECT mode FROM modes WHERE column_name = 'state')) AS state,
         coalesce(s.city, (SELECT mode FROM modes WHERE column_name = 'city')) AS city,
         coalesce(s.zip_code, (SELECT mode FROM modes WHERE column_name = 'zip_code')) AS zip_code,
         coalesce(s.lat_long, (SELECT mode FROM modes WHERE column_name = 'lat_long')) AS lat_long,
         coalesce(s.latitude, med.latitude) AS latitude,
         coalesce(s.longitude, med.longitude) AS longitude,
         coalesce(s.gender, (SELECT mode FROM modes WHERE column_name = 'gender')) AS gender,
         coalesce(s.senior_citizen, (SELECT mode FROM modes WHERE column_name = 'senior_citizen')) AS senior_citizen,
         coalesce(s.partner, (SELECT mode FROM modes WHERE column_name = 'partner')) AS partner,
         coalesce(s.dependents, (SELECT mode FROM modes WHERE column_name = 'dependents')) AS dependents,
         coalesce(s.tenure_months, med.tenure_months) AS tenure_months,
         coalesce(s.phone_service, (SELECT mode FROM modes WHERE column_name = 'phone_service')) AS phone_service,
         coalesce(s.multiple_lines, (SELECT mode FROM modes WHERE column_name = 'multiple_lines')) AS multiple_lines,
         coalesce(s.internet_service, (SELECT mode FROM modes WHERE column_name = 'internet_service')) AS internet_service,
         coalesce(s.online_security, (SELECT mode FROM modes WHERE column_name = 'online_security')) AS online_security,
         coalesce(s.online_backup, (SELECT mode FROM modes WHERE column_name = 'online_backup')) AS online_backup,
         coalesce(s.device_protection, (SELECT mode FROM modes WHERE column_name = 'device_protection')) AS device_protection,
         coalesce(s.tech_support, (SELECT mode FROM modes WHERE column_name = 'tech_support')) AS tech_support,
         coalesce(s.streaming_tv, (SELECT mode FROM modes WHERE column_name = 'streaming_tv')) AS streaming_tv,
         coalesce(s.streaming_movies, (SELECT mode FROM modes WHERE column_name = 'streaming_movies')) AS streaming_movies,
         coalesce(s.contract, (SELECT mode FROM modes WHERE column_name = 'contract')) AS contract,
         coalesce(s.paperless_billing, (SELECT mode FROM modes WHERE column_name = 'paperless_billing')) AS paperless_billing,
         coalesce(s.payment_method, (SELECT mode FROM modes WHERE column_name = 'payment_method')) AS payment_method,
         coalesce(s.monthly_charges, med.monthly_charges) AS monthly_charges,
         coalesce(s.total_charges, (SELECT mode FROM modes WHERE column_name = 'total_charges')) AS total_charges,
         coalesce(s.churn_label, (SELECT mode FROM modes WHERE column_name = 'churn_label')) AS churn_label,
         coalesce(s.churn_value, med.churn_value) AS churn_value,
         coalesce(s.churn_score, med.churn_score) AS churn_score,
         coalesce(s.cltv, med.cltv) AS cltv,
         coalesce(s.churn_reason, (SELECT mode FROM modes WHERE column_name = 'churn_reason')) AS churn_reason
  FROM s, med)
SELECT customer_id, 'count' AS feature, coalesce(count, 0.0) AS value, churn_value AS label FROM cleaned
UNION ALL
SELECT customer_id, 'zip_code' AS feature, coalesce(CASE WHEN regexp_full_match(regexp_replace(zip_code, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(zip_code, '^\s+|\s+$', '', 'g') AS DOUBLE) END, 0.0) AS value, churn_value AS label FROM cleaned
UNION ALL
SELECT customer_id, 'latitude' AS feature, coalesce(latitude, 0.0) AS value, churn_value AS label FROM cleaned
UNION ALL
SELECT customer_id, 'longitude' AS feature, coalesce(longitude, 0.0) AS value, churn_value AS label FROM cleaned
UNION ALL
SELECT customer_id, 'tenure_months' AS feature, coalesce(tenure_months, 0.0) AS value, churn_value AS label FROM cleaned
UNION ALL
SELECT customer_id, 'monthly_charges' AS feature, coalesce(monthly_charges, 0.0) AS value, churn_value AS label FROM cleaned
UNION ALL
SELECT customer_id, 'total_charges' AS feature, coalesce(CASE WHEN regexp_full_match(regexp_replace(total_charges, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(total_charges, '^\s+|\s+$', '', 'g') AS DOUBLE) END, 0.0) AS value, churn_value AS label FROM cleaned
UNION ALL
SELECT customer_id, 'churn_score' AS feature, coalesce(churn_score, 0.0) AS value, churn_value AS label FROM cleaned
UNION ALL
SELECT customer_id, 'cltv' AS feature, coalesce(cltv, 0.0) AS value, churn_value AS label FROM cleaned
UNION ALL
SELECT customer_id, 'country_' || coalesce(country, '0') AS feature, 1.0 AS value, churn_value AS label FROM cleaned WHERE coalesce(country, '0') <> (SELECT min(coalesce(country, '0')) FROM cleaned)
UNION ALL
SELECT customer_id, 'state_' || coalesce(state, '0') AS feature, 1.0 AS value, churn_value AS label FROM cleaned WHERE coalesce(state, '0') <> (SELECT min(coalesce(state, '0')) FROM cleaned)
UNION ALL
SELECT customer_id, 'city_' || coalesce(city, '0') AS feature, 1.0 AS value, churn_value AS label FROM cleaned WHERE coalesce(city, '0') <> (SELECT min(coalesce(city, '0')) FROM cleaned)
UNION ALL
SELECT customer_id, 'gender_' || coalesce(gender, '0') AS feature, 1.0 AS value, churn_value AS label FROM cleaned WHERE coalesce(gender, '0') <> (SELECT min(coalesce(gender, '0')) FROM cleaned)
UNION ALL
SELECT customer_id, 'senior_citizen_' || coalesce(senior_citizen, '0') AS feature, 1.0 AS value, churn_value AS label FROM cleaned WHERE coalesce(senior_citizen, '0') <> (SELECT min(coalesce(senior_citizen, '0')) FROM cleaned)
UNION ALL
SELECT customer_id, 'partner_' || coalesce(partner, '0') AS feature, 1.0 AS value, churn_value AS label FROM cleaned WHERE coalesce(partner, '0') <> (SELECT min(coalesce(partner, '0')) FROM cleaned)
UNION ALL
SELECT customer_id, 'dependents_' || coalesce(dependents, '0') AS feature, 1.0 AS value, churn_value AS label FROM cleaned WHERE coalesce(dependents, '0') <> (SELECT min(coalesce(dependents, '0')) FROM cleaned)
UNION ALL
SELECT customer_id, 'phone_service_' || coalesce(phone_service, '0') AS feature, 1.0 AS value, churn_value AS label FROM cleaned WHERE coalesce(phone_service, '0') <> (SELECT min(coalesce(phone_service, '0')) FROM cleaned)
UNION ALL
SELECT customer_id, 'multiple_lines_' || coalesce(multiple_lines, '0') AS feature, 1.0 AS value, churn_value AS label FROM cleaned WHERE coalesce(multiple_lines, '0') <> (SELECT min(coalesce(multiple_lines, '0')) FROM cleaned)
UNION ALL
SELECT customer_id, 'internet_service_' || coalesce(internet_service, '0') AS feature, 1.0 AS value, churn_value AS label FROM cleaned WHERE coalesce(internet_service, '0') <> (SELECT min(coalesce(internet_service, '0')) FROM cleaned)
UNION ALL
SELECT customer_id, 'online_security_' || coalesce(online_security, '0') AS feature, 1.0 AS value, churn_value AS label FROM cleaned WHERE coalesce(online_security, '0') <> (SELECT min(coalesce(online_security, '0')) FROM cleaned)
UNION ALL
SELECT customer_id, 'online_backup_' || coalesce(online_backup, '0') AS feature, 1.0 AS value, churn_value AS label FROM cleaned WHERE coalesce(online_backup, '0') <> (SELECT min(coalesce(online_backup, '0')) FROM cleaned)
UNION ALL
SELECT customer_id, 'device_protection_' || coalesce(device_protection, '0') AS feature, 1.0 AS value, churn_value AS label FROM cleaned WHERE coalesce(device_protection, '0') <> (SELECT min(coalesce(device_protection, '0')) FROM cleaned)
UNION ALL
SELECT customer_id, 'tech_support_' || coalesce(tech_support, '0') AS feature, 1.0 AS value, churn_value AS label FROM cleaned WHERE coalesce(tech_support, '0') <> (SELECT min(coalesce(tech_support, '0')) FROM cleaned)
UNION ALL
SELECT customer_id, 'streaming_tv_' || coalesce(streaming_tv, '0') AS feature, 1.0 AS value, churn_value AS label FROM cleaned WHERE coalesce(streaming_tv, '0') <> (SELECT min(coalesce(streaming_tv, '0')) FROM cleaned)
UNION ALL
SELECT customer_id, 'streaming_movies_' || coalesce(streaming_movies, '0') AS feature, 1.0 AS value, churn_value AS label FROM cleaned WHERE coalesce(streaming_movies, '0') <> (SELECT min(coalesce(streaming_movies, '0')) FROM cleaned)
UNION ALL
SELECT customer_id, 'contract_' || coalesce(contract, '0') AS feature, 1.0 AS value, churn_value AS label FROM cleaned WHERE coalesce(contract, '0') <> (SELECT min(coalesce(contract, '0')) FROM cleaned)
UNION ALL
SELECT customer_id, 'paperless_billing_' || coalesce(paperless_billing, '0') AS feature, 1.0 AS value, churn_value AS label FROM cleaned WHERE coalesce(paperless_billing, '0') <> (SELECT min(coalesce(paperless_billing, '0')) FROM cleaned)
UNION ALL
SELECT customer_id, 'payment_method_' || coalesce(payment_method, '0') AS feature, 1.0 AS value, churn_value AS label FROM cleaned WHERE coalesce(payment_method, '0') <> (SELECT min(coalesce(payment_method, '0')) FROM cleaned)
