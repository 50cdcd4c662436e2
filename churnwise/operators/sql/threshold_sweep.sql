-- Precision, recall, F1 and flagged users at thresholds 0.5 down to 0.1.
WITH s AS (SELECT model, msno, max(score) AS score FROM model_scores WHERE score IS NOT NULL GROUP BY model, msno),
sc AS (SELECT s.model, s.msno, l.is_churn, s.score FROM s JOIN churn_labels l USING (msno)),
t AS (SELECT unnest([0.5, 0.4, 0.3, 0.2, 0.1]) AS threshold),
m AS (SELECT model, threshold, count(*) FILTER (WHERE score >= threshold AND is_churn = 1) AS tp,
             count(*) FILTER (WHERE score >= threshold AND is_churn = 0) AS fp, count(*) FILTER (WHERE score < threshold AND is_churn = 1) AS fn
      FROM sc, t GROUP BY model, threshold),
k AS (SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS prec, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS rec FROM m)
SELECT model, threshold::DOUBLE AS threshold, tp + fp AS flagged, prec AS precision, rec AS recall,
       CASE WHEN prec + rec > 0 THEN 2 * prec * rec / (prec + rec) ELSE 0 END AS f1 FROM k
