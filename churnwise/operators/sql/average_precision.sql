-- Step-wise average precision per model.
WITH s AS (SELECT model, msno, max(score) AS score FROM model_scores WHERE score IS NOT NULL GROUP BY model, msno),
sc AS (SELECT s.model, s.msno, l.is_churn, s.score FROM s JOIN churn_labels l USING (msno)),
d AS (SELECT model, score, sum(is_churn) AS p, count(*) - sum(is_churn) AS q FROM sc GROUP BY model, score),
c AS (SELECT *, sum(p) OVER w AS tp, sum(q) OVER w AS fp, sum(p) OVER (PARTITION BY model) AS npos, sum(q) OVER (PARTITION BY model) AS nneg,
             row_number() OVER w AS point
      FROM d WINDOW w AS (PARTITION BY model ORDER BY score DESC ROWS UNBOUNDED PRECEDING))
SELECT model, CASE WHEN max(npos) > 0 THEN sum((p / npos) * (tp / (tp + fp))) END AS average_precision FROM c GROUP BY model
