-- One metrics record per model, rounded to 4 decimals, with recall at fixed budgets.
WITH s AS (SELECT model, msno, max(score) AS score FROM model_scores WHERE score IS NOT NULL GROUP BY model, msno),
sc AS (SELECT s.model, s.msno, l.is_churn, s.score FROM s JOIN churn_labels l USING (msno)),
d AS (SELECT model, score, sum(is_churn) AS p, count(*) - sum(is_churn) AS q FROM sc GROUP BY model, score),
c AS (SELECT *, sum(p) OVER w AS tp, sum(q) OVER w AS fp, sum(p) OVER (PARTITION BY model) AS npos, sum(q) OVER (PARTITION BY model) AS nneg,
             row_number() OVER w AS point
      FROM d WINDOW w AS (PARTITION BY model ORDER BY score DESC ROWS UNBOUNDED PRECEDING)),
r AS (SELECT model, msno, is_churn, row_number() OVER w AS rk, sum(is_churn) OVER w AS hits,
             count(*) OVER (PARTITION BY model) AS n, sum(is_churn) OVER (PARTITION BY model) AS npos
      FROM sc WINDOW w AS (PARTITION BY model ORDER BY score DESC, msno ASC ROWS UNBOUNDED PRECEDING)),
m AS (SELECT model, count(*) AS n, sum(is_churn) AS pos, count(*) FILTER (WHERE score >= 0.5 AND is_churn = 1) AS tp,
             count(*) FILTER (WHERE score >= 0.5 AND is_churn = 0) AS fp, count(*) FILTER (WHERE score < 0.5 AND is_churn = 1) AS fn FROM sc GROUP BY model),
k AS (SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS prec, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS rec FROM m),
rm AS (SELECT model, CASE WHEN max(npos) > 0 AND max(nneg) > 0 THEN sum(q * (tp - p / 2.0)) / (max(npos) * max(nneg)) END AS roc_auc,
              CASE WHEN max(npos) > 0 THEN sum((p / npos) * (tp / (tp + fp))) END AS average_precision FROM c GROUP BY model),
ak AS (SELECT model, map(list(rk::BIGINT ORDER BY rk), list(round(CASE WHEN npos > 0 THEN hits / npos END, 4) ORDER BY rk)) AS recall_at_k
       FROM r WHERE rk IN (5000, 10000, 25000, 50000, 100000) GROUP BY model)
SELECT k.model, round(roc_auc, 4) AS roc_auc, round(average_precision, 4) AS average_precision, round(prec, 4) AS precision, round(rec, 4) AS recall,
       round(CASE WHEN prec + rec > 0 THEN 2 * prec * rec / (prec + rec) ELSE 0 END, 4) AS f1, round(pos / n, 4) AS churn_rate,
       n AS n_val, pos::BIGINT AS n_val_churners, coalesce(ak.recall_at_k, MAP {}) AS recall_at_k
FROM k JOIN rm USING (model) LEFT JOIN ak USING (model)
