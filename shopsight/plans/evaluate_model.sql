-- Scoreboard of deployed models: pair count, accuracy, class-1 precision,
-- recall and F1, and exact ROC area.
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
m2 AS (SELECT *, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1 FROM m),
auc AS (
  SELECT t.model_name, t.positives, t.negatives,
         CASE WHEN t.positives = 0 OR t.negatives = 0 THEN NULL
              ELSE (SELECT sum(CASE WHEN p.score > q.score THEN 1.0
                                    WHEN p.score = q.score THEN 0.5 ELSE 0.0 END)
                    FROM pairs p JOIN pairs q ON p.model_name = q.model_name
                    WHERE p.model_name = t.model_name AND p.label = 1 AND q.label = 0)
                   / (t.positives * t.negatives) END AS roc_auc
  FROM (SELECT model_name, CAST(sum(label) AS BIGINT) AS positives,
               CAST(count(*) - sum(label) AS BIGINT) AS negatives
        FROM pairs GROUP BY model_name) t)
SELECT m2.model_name, CAST(m2.n AS BIGINT) AS n, accuracy, precision, recall, f1, auc.roc_auc
FROM m2 LEFT JOIN auc ON m2.model_name = auc.model_name
