-- Balanced class weights of the training rows of the split.
WITH t AS (SELECT customer_id, churn_value, md5('42:' || customer_id) AS h FROM telco_customers),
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
  SELECT ranked.customer_id, ranked.churn_value,
         CASE WHEN rn <= quota.q THEN 'test' ELSE 'train' END AS split
  FROM ranked JOIN quota ON ranked.churn_value = quota.c),
c AS (SELECT churn_value, count(*) AS rows FROM split WHERE split = 'train' GROUP BY churn_value)
SELECT churn_value, rows, (SELECT sum(rows) FROM c) / ((SELECT count(*) FROM c) * rows) AS weight FROM c
