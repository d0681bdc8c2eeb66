-- Type and non-null count of every churn-export column, in table order.
SELECT CAST(1 AS INTEGER) AS position, 'customer_id' AS column_name, 'string' AS data_type, count(customer_id) AS non_null FROM telco_customers
UNION ALL
SELECT 2, 'count', 'bigint', count(count) FROM telco_customers
UNION ALL
SELECT 3, 'country', 'string', count(country) FROM telco_customers
UNION ALL
SELECT 4, 'state', 'string', count(state) FROM telco_customers
UNION ALL
SELECT 5, 'city', 'string', count(city) FROM telco_customers
UNION ALL
SELECT 6, 'zip_code', 'string', count(zip_code) FROM telco_customers
UNION ALL
SELECT 7, 'lat_long', 'string', count(lat_long) FROM telco_customers
UNION ALL
SELECT 8, 'latitude', 'double', count(latitude) FROM telco_customers
UNION ALL
SELECT 9, 'longitude', 'double', count(longitude) FROM telco_customers
UNION ALL
SELECT 10, 'gender', 'string', count(gender) FROM telco_customers
UNION ALL
SELECT 11, 'senior_citizen', 'string', count(senior_citizen) FROM telco_customers
UNION ALL
SELECT 12, 'partner', 'string', count(partner) FROM telco_customers
UNION ALL
SELECT 13, 'dependents', 'string', count(dependents) FROM telco_customers
UNION ALL
SELECT 14, 'tenure_months', 'bigint', count(tenure_months) FROM telco_customers
UNION ALL
SELECT 15, 'phone_service', 'string', count(phone_service) FROM telco_customers
UNION ALL
SELECT 16, 'multiple_lines', 'string', count(multiple_lines) FROM telco_customers
UNION ALL
SELECT 17, 'internet_service', 'string', count(internet_service) FROM telco_customers
UNION ALL
SELECT 18, 'online_security', 'string', count(online_security) FROM telco_customers
UNION ALL
SELECT 19, 'online_backup', 'string', count(online_backup) FROM telco_customers
UNION ALL
SELECT 20, 'device_protection', 'string', count(device_protection) FROM telco_customers
UNION ALL
SELECT 21, 'tech_support', 'string', count(tech_support) FROM telco_customers
UNION ALL
SELECT 22, 'streaming_tv', 'string', count(streaming_tv) FROM telco_customers
UNION ALL
SELECT 23, 'streaming_movies', 'string', count(streaming_movies) FROM telco_customers
UNION ALL
SELECT 24, 'contract', 'string', count(contract) FROM telco_customers
UNION ALL
SELECT 25, 'paperless_billing', 'string', count(paperless_billing) FROM telco_customers
UNION ALL
SELECT 26, 'payment_method', 'string', count(payment_method) FROM telco_customers
UNION ALL
SELECT 27, 'monthly_charges', 'double', count(monthly_charges) FROM telco_customers
UNION ALL
SELECT 28, 'total_charges', 'string', count(total_charges) FROM telco_customers
UNION ALL
SELECT 29, 'churn_label', 'string', count(churn_label) FROM telco_customers
UNION ALL
SELECT 30, 'churn_value', 'bigint', count(churn_value) FROM telco_customers
UNION ALL
SELECT 31, 'churn_score', 'bigint', count(churn_score) FROM telco_customers
UNION ALL
SELECT 32, 'cltv', 'bigint', count(cltv) FROM telco_customers
UNION ALL
SELECT 33, 'churn_reason', 'string', count(churn_reason) FROM telco_customers
