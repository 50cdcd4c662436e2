-- Per-class precision, recall, F1 and support, accuracy and averages at 0.5.
WITH s AS (SELECT model, msno, max(score) AS score FROM model_scores WHERE score IS NOT NULL GROUP BY model, msno),
sc AS (SELECT s.model, s.msno, l.is_churn, s.score FROM s JOIN churn_labels l USING (msno)),
m AS (SELECT model, count(*) FILTER (WHERE score >= 0.5 AND is_churn = 1) AS tp, count(*) FILTER (WHERE score >= 0.5 AND is_churn = 0) AS fp,
             count(*) FILTER (WHERE score < 0.5 AND is_churn = 1) AS fn, count(*) FILTER (WHERE score < 0.5 AND is_churn = 0) AS tn
      FROM sc GROUP BY model),
k AS (SELECT *, tp + fn AS pos, tn + fp AS neg, tp + fn + tn + fp AS n,
             CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS p1, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS r1,
             CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END AS p0, CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS r0 FROM m),
f AS (SELECT *, CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END AS f1, CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END AS f0 FROM k)
SELECT model, 'no_churn' AS row_name, p0 AS precision, r0 AS recall, f0 AS f1, neg AS support FROM f
UNION ALL SELECT model, 'churn', p1, r1, f1, pos FROM f
UNION ALL SELECT model, 'accuracy', NULL, NULL, (tp + tn) / n, n FROM f
UNION ALL SELECT model, 'macro_avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM f
UNION ALL SELECT model, 'weighted_avg', (p0 * neg + p1 * pos) / n, (r0 * neg + r1 * pos) / n, (f0 * neg + f1 * pos) / n, n FROM f
