-- Customers with every numeric model input present (charges coerced first).
WITH t AS (
  SELECT customer_id, count, latitude, longitude, tenure_months, monthly_charges,
         regexp_replace(total_charges, '^\s+|\s+$', '', 'g') AS tc
  FROM telco_customers),
c AS (
  SELECT customer_id, count,
         CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS latitude,
         CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS longitude,
         tenure_months,
         CASE WHEN isnan(monthly_charges) THEN NULL ELSE monthly_charges END AS monthly_charges,
         CASE WHEN regexp_full_match(tc, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(tc AS DOUBLE) END AS total_charges
  FROM t)
SELECT * FROM c
WHERE count IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
  AND tenure_months IS NOT NULL AND monthly_charges IS NOT NULL AND total_charges IS NOT NULL
