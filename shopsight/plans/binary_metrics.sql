-- Accuracy and class-1 precision, recall and F1 of each deployed model's
-- stored predictions; a zero denominator gives 0.
WITH cust AS (SELECT DISTINCT customer_id, churn_value FROM telco_customers),
pairs AS (
  SELECT s.model_name, CAST(c.churn_value AS INTEGER) AS label,
         CAST(s.predicted AS INTEGER) AS predicted, s.score
  FROM churn_scores s JOIN cust c ON s.customer_id = c.customer_id
  WHERE s.score IS NOT NULL AND NOT isnan(s.score)),
cnt AS (
  SELECT model_name,
         count(*) FILTER (WHERE label = 1 AND predicted = 1) AS tp,
         count(*) FILTER (WHERE label = 0 AND predicted = 1) AS fp,
         count(*) FILTER (WHERE label = 1 AND predicted = 0) AS fn,
         count(*) FILTER (WHERE label = 0 AND predicted = 0) AS tn,
         count(*) AS n
  FROM pairs GROUP BY model_name),
m AS (
  SELECT model_name, tp, fp, fn, tn, n,
         coalesce((tp + tn) / nullif(n, 0), 0) AS accuracy,
         coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
         coalesce(tp / nullif(tp + fn, 0), 0) AS recall
  FROM cnt),
m2 AS (SELECT *, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1 FROM m)
SELECT model_name, tp, fp, fn, tn, accuracy, precision, recall, f1 FROM m2
