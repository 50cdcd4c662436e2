-- Counts by label and prediction at threshold 0.5.
WITH s AS (SELECT model, msno, max(score) AS score FROM model_scores WHERE score IS NOT NULL GROUP BY model, msno),
sc AS (SELECT s.model, s.msno, l.is_churn, s.score FROM s JOIN churn_labels l USING (msno))
SELECT model, count(*) FILTER (WHERE score < 0.5 AND is_churn = 0) AS tn, count(*) FILTER (WHERE score >= 0.5 AND is_churn = 0) AS fp,
       count(*) FILTER (WHERE score < 0.5 AND is_churn = 1) AS fn, count(*) FILTER (WHERE score >= 0.5 AND is_churn = 1) AS tp
FROM sc GROUP BY model
