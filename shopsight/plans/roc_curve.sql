-- Full ROC curve per deployed model: the origin, then one point per distinct
-- score in descending order with the shares scoring at least that much.
WITH cust AS (SELECT DISTINCT customer_id, churn_value FROM telco_customers),
pairs AS (
  SELECT s.model_name, CAST(c.churn_value AS INTEGER) AS label,
         CAST(s.predicted AS INTEGER) AS predicted, s.score
  FROM churn_scores s JOIN cust c ON s.customer_id = c.customer_id
  WHERE s.score IS NOT NULL AND NOT isnan(s.score)),
g AS (SELECT model_name, score, sum(label) AS pos, count(*) - sum(label) AS neg
      FROM pairs GROUP BY model_name, score),
t AS (SELECT model_name, sum(pos) AS P, sum(neg) AS N FROM g GROUP BY model_name),
c AS (
  SELECT model_name, score,
         sum(pos) OVER w AS cp, sum(neg) OVER w AS cn, row_number() OVER w AS point
  FROM g WINDOW w AS (PARTITION BY model_name ORDER BY score DESC
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT model_name, 0 AS point, CAST(NULL AS DOUBLE) AS threshold,
       CASE WHEN N > 0 THEN 0.0 END AS fpr, CASE WHEN P > 0 THEN 0.0 END AS tpr
FROM t
UNION ALL
SELECT c.model_name, CAST(c.point AS INTEGER), c.score,
       CASE WHEN t.N > 0 THEN c.cn / t.N END, CASE WHEN t.P > 0 THEN c.cp / t.P END
FROM c JOIN t ON c.model_name = t.model_name
