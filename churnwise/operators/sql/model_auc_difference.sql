-- ROC AUC difference of each pair of models, from every pair of a churner and a non-churner.
WITH s AS (SELECT model, msno, max(score) AS score FROM model_scores WHERE score IS NOT NULL GROUP BY model, msno),
b AS (SELECT a.model AS model_a, b.model AS model_b, msno, is_churn, a.score AS sa, b.score AS sb
      FROM s a JOIN s b USING (msno) JOIN churn_labels USING (msno) WHERE a.model < b.model),
x AS (SELECT p.model_a, p.model_b, p.msno AS churner, q.msno AS other,
             CASE WHEN p.sa > q.sa THEN 1 WHEN p.sa = q.sa THEN 0.5 ELSE 0 END AS wa,
             CASE WHEN p.sb > q.sb THEN 1 WHEN p.sb = q.sb THEN 0.5 ELSE 0 END AS wb
      FROM b p JOIN b q ON p.model_a = q.model_a AND p.model_b = q.model_b AND p.is_churn = 1 AND q.is_churn = 0),
c AS (SELECT model_a, model_b, churner, avg(wa) AS a, avg(wb) AS b FROM x GROUP BY ALL),
o AS (SELECT model_a, model_b, other, avg(wa) AS a, avg(wb) AS b FROM x GROUP BY ALL),
v1 AS (SELECT model_a, model_b, avg(a) AS auc_a, avg(b) AS auc_b, var_samp(a - b) / count(*) AS v FROM c GROUP BY ALL),
v0 AS (SELECT model_a, model_b, var_samp(a - b) / count(*) AS v FROM o GROUP BY ALL),
m AS (SELECT DISTINCT model FROM s JOIN churn_labels USING (msno)),
n AS (SELECT a.model AS model_a, b.model AS model_b, (SELECT count(*) FROM b AS r WHERE r.model_a = a.model AND r.model_b = b.model) AS n_users
      FROM m a JOIN m b ON a.model < b.model)
SELECT model_a, model_b, n_users, auc_a, auc_b, auc_a - auc_b AS difference, sqrt(v1.v + v0.v) AS std_error,
       auc_a - auc_b - 1.96 * sqrt(v1.v + v0.v) AS ci_low, auc_a - auc_b + 1.96 * sqrt(v1.v + v0.v) AS ci_high
FROM n LEFT JOIN v1 USING (model_a, model_b) LEFT JOIN v0 USING (model_a, model_b)
