-- Threshold metrics at 0.5 beside ROC AUC and average precision.
WITH s AS (SELECT model, msno, max(score) AS score FROM model_scores WHERE score IS NOT NULL GROUP BY model, msno),
sc AS (SELECT s.model, s.msno, l.is_churn, s.score FROM s JOIN churn_labels l USING (msno)),
d AS (SELECT model, score, sum(is_churn) AS p, count(*) - sum(is_churn) AS q FROM sc GROUP BY model, score),
c AS (SELECT *, sum(p) OVER w AS tp, sum(q) OVER w AS fp, sum(p) OVER (PARTITION BY model) AS npos, sum(q) OVER (PARTITION BY model) AS nneg,
             row_number() OVER w AS point
      FROM d WINDOW w AS (PARTITION BY model ORDER BY score DESC ROWS UNBOUNDED PRECEDING)),
m AS (SELECT model, count(*) AS n, sum(is_churn) AS pos,
             count(*) FILTER (WHERE score >= 0.5 AND is_churn = 1) AS tp, count(*) FILTER (WHERE score >= 0.5 AND is_churn = 0) AS fp,
             count(*) FILTER (WHERE score < 0.5 AND is_churn = 1) AS fn, count(*) FILTER (WHERE score < 0.5 AND is_churn = 0) AS tn
      FROM sc GROUP BY model),
r AS (SELECT model, CASE WHEN max(npos) > 0 AND max(nneg) > 0 THEN sum(q * (tp - p / 2.0)) / (max(npos) * max(nneg)) END AS roc_auc,
             CASE WHEN max(npos) > 0 THEN sum((p / npos) * (tp / (tp + fp))) END AS average_precision FROM c GROUP BY model),
k AS (SELECT model, n, pos, (tp + tn) / n AS accuracy,
             CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS prec, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS rec FROM m)
SELECT k.model, n AS n_users, pos::BIGINT AS n_churners, accuracy, prec AS precision, rec AS recall,
       CASE WHEN prec + rec > 0 THEN 2 * prec * rec / (prec + rec) ELSE 0 END AS f1, roc_auc, average_precision
FROM k JOIN r USING (model)
