-- Indicators for every contract, payment-method and internet-service level
-- seen in the training rows; unseen and missing values give zeros.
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
train AS (SELECT * FROM split WHERE split = 'train')
  SELECT x.customer_id, 'contract_' || l.v AS feature, CAST(coalesce(x.contract = l.v, false) AS INTEGER) AS value
  FROM telco_customers x, (SELECT v FROM (SELECT v, row_number() OVER (ORDER BY v) AS rk FROM (SELECT DISTINCT contract AS v FROM train WHERE contract IS NOT NULL)) ) l
UNION ALL
  SELECT x.customer_id, 'payment_method_' || l.v AS feature, CAST(coalesce(x.payment_method = l.v, false) AS INTEGER) AS value
  FROM telco_customers x, (SELECT v FROM (SELECT v, row_number() OVER (ORDER BY v) AS rk FROM (SELECT DISTINCT payment_method AS v FROM train WHERE payment_method IS NOT NULL)) ) l
UNION ALL
  SELECT x.customer_id, 'internet_service_' || l.v AS feature, CAST(coalesce(x.internet_service = l.v, false) AS INTEGER) AS value
  FROM telco_customers x, (SELECT v FROM (SELECT v, row_number() OVER (ORDER BY v) AS rk FROM (SELECT DISTINCT internet_service AS v FROM train WHERE internet_service IS NOT NULL)) ) l
