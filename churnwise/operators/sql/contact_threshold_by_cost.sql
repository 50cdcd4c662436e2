-- Cheapest score threshold per model and loss ratio, contacting nobody included.
WITH s AS (SELECT model, msno, max(score) AS score FROM model_scores WHERE score IS NOT NULL GROUP BY model, msno),
u AS (SELECT model, score, is_churn FROM s JOIN churn_labels USING (msno)),
t AS (SELECT DISTINCT model, score AS threshold FROM u UNION ALL SELECT DISTINCT model, NULL FROM u),
c AS (SELECT model, threshold, coalesce(sum((score >= threshold)::INT), 0) AS contacted,
             coalesce(sum((score >= threshold AND is_churn = 1)::INT), 0) AS churners_reached, sum(is_churn) AS churners
      FROM t JOIN u USING (model) GROUP BY model, threshold),
r AS (SELECT *, contacted + loss_ratio * (churners - churners_reached) AS cost FROM c, (SELECT unnest([2, 5, 10, 20]) AS loss_ratio)),
h AS (SELECT model, loss_ratio, sum((score >= 0.5)::INT) + loss_ratio * sum((score < 0.5 AND is_churn = 1)::INT) AS cost_at_half
      FROM u, (SELECT unnest([2, 5, 10, 20]) AS loss_ratio) GROUP BY model, loss_ratio)
SELECT model, loss_ratio, threshold, contacted, churners_reached, cost, cost_at_half
FROM r JOIN h USING (model, loss_ratio)
QUALIFY row_number() OVER (PARTITION BY model, loss_ratio ORDER BY cost, contacted) = 1
