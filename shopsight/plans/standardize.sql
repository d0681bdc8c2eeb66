-- Numeric customer columns as z-scores with the training rows' mean and
-- population deviation (1 when the deviation is 0).
WITH t AS (SELECT *, md5('42:' || customer_id) AS h FROM telco_customers),
cnt AS (SELECT churn_value AS c, count(*) AS k FROM t GROUP BY churn_value),
tot AS (SELECT sum(k) AS n, CAST(ceil(0.2 * sum(k)) AS BIGINT) AS total FROM cnt),
ex AS (SELECT c, k, total * k / n AS e, floor(total * k / n) AS fl, total FROM cnt, tot),
rem AS (SELECT max(total) - sum(fl) AS r FROM ex),
quota AS (
  SELECT c, fl + CASE WHEN row_number() OVER (ORDER BY e - fl DESC, c ASC) <= (SELECT r FROM rem)
                      THEN 1 ELSE 0 END AS q
  FROM ex),
ranked AS (SELECT t.*, row_number() OVER (PARTITION BY churn_value ORDER BY h, customer_id) AS rn
           FROM t),
split AS (
  SELECT ranked.*, CASE WHEN rn <= quota.q THEN 'test' ELSE 'train' END AS split
  FROM ranked JOIN quota ON ranked.churn_value = quota.c),
train AS (SELECT * FROM split WHERE split = 'train'),
st AS (
  SELECT avg(CAST(count AS DOUBLE)) AS count_m, coalesce(nullif(stddev_pop(CAST(count AS DOUBLE)), 0), 1) AS count_s,
         avg(CAST(latitude AS DOUBLE)) AS latitude_m, coalesce(nullif(stddev_pop(CAST(latitude AS DOUBLE)), 0), 1) AS latitude_s,
         avg(CAST(longitude AS DOUBLE)) AS longitude_m, coalesce(nullif(stddev_pop(CAST(longitude AS DOUBLE)), 0), 1) AS longitude_s,
         avg(CAST(tenure_months AS DOUBLE)) AS tenure_months_m, coalesce(nullif(stddev_pop(CAST(tenure_months AS DOUBLE)), 0), 1) AS tenure_months_s,
         avg(CAST(monthly_charges AS DOUBLE)) AS monthly_charges_m, coalesce(nullif(stddev_pop(CAST(monthly_charges AS DOUBLE)), 0), 1) AS monthly_charges_s,
         avg(CAST(churn_score AS DOUBLE)) AS churn_score_m, coalesce(nullif(stddev_pop(CAST(churn_score AS DOUBLE)), 0), 1) AS churn_score_s,
         avg(CAST(cltv AS DOUBLE)) AS cltv_m, coalesce(nullif(stddev_pop(CAST(cltv AS DOUBLE)), 0), 1) AS cltv_s
  FROM train)
SELECT x.customer_id,
       (CAST(x.count AS DOUBLE) - st.count_m) / st.count_s AS count,
       (CAST(x.latitude AS DOUBLE) - st.latitude_m) / st.latitude_s AS latitude,
       (CAST(x.longitude AS DOUBLE) - st.longitude_m) / st.longitude_s AS longitude,
       (CAST(x.tenure_months AS DOUBLE) - st.tenure_months_m) / st.tenure_months_s AS tenure_months,
       (CAST(x.monthly_charges AS DOUBLE) - st.monthly_charges_m) / st.monthly_charges_s AS monthly_charges,
       (CAST(x.churn_score AS DOUBLE) - st.churn_score_m) / st.churn_score_s AS churn_score,
       (CAST(x.cltv AS DOUBLE) - st.cltv_m) / st.cltv_s AS cltv
FROM telco_customers x, st
