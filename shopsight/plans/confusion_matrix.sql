-- Actual versus predicted class counts per deployed model, all four cells.
WITH cust AS (SELECT DISTINCT customer_id, churn_value FROM telco_customers),
pairs AS (
  SELECT s.model_name, CAST(c.churn_value AS INTEGER) AS label,
         CAST(s.predicted AS INTEGER) AS predicted, s.score
  FROM churn_scores s JOIN cust c ON s.customer_id = c.customer_id
  WHERE s.score IS NOT NULL AND NOT isnan(s.score)),
cells AS (
  SELECT m.model_name, a.actual, p.predicted
  FROM (SELECT DISTINCT model_name FROM pairs) m,
       (VALUES (0), (1)) a(actual), (VALUES (0), (1)) p(predicted))
SELECT c.model_name, CAST(c.actual AS INTEGER) AS actual,
       CAST(c.predicted AS INTEGER) AS predicted, count(x.label) AS count
FROM cells c LEFT JOIN pairs x
  ON x.model_name = c.model_name AND x.label = c.actual AND x.predicted = c.predicted
GROUP BY c.model_name, c.actual, c.predicted
