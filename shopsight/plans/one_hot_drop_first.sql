-- Contract and payment-method indicators for every level but the smallest.
  SELECT x.customer_id, 'contract_' || l.v AS feature, CAST(coalesce(x.contract = l.v, false) AS INTEGER) AS value
  FROM telco_customers x, (SELECT v FROM (SELECT v, row_number() OVER (ORDER BY v) AS rk FROM (SELECT DISTINCT contract AS v FROM telco_customers WHERE contract IS NOT NULL)) WHERE rk > 1) l
UNION ALL
  SELECT x.customer_id, 'payment_method_' || l.v AS feature, CAST(coalesce(x.payment_method = l.v, false) AS INTEGER) AS value
  FROM telco_customers x, (SELECT v FROM (SELECT v, row_number() OVER (ORDER BY v) AS rk FROM (SELECT DISTINCT payment_method AS v FROM telco_customers WHERE payment_method IS NOT NULL)) WHERE rk > 1) l
