-- Recall and precision at each K, one column per scored model.
WITH s AS (SELECT model, msno, max(score) AS score FROM model_scores WHERE score IS NOT NULL GROUP BY model, msno),
sc AS (SELECT s.model, s.msno, l.is_churn, s.score FROM s JOIN churn_labels l USING (msno)),
r AS (SELECT model, msno, is_churn, row_number() OVER w AS rk, sum(is_churn) OVER w AS hits,
             count(*) OVER (PARTITION BY model) AS n, sum(is_churn) OVER (PARTITION BY model) AS npos
      FROM sc WINDOW w AS (PARTITION BY model ORDER BY score DESC, msno ASC ROWS UNBOUNDED PRECEDING)),
t AS (SELECT DISTINCT model, n, least(k, n) AS k FROM (SELECT DISTINCT model, n FROM r),
        (SELECT unnest([5000, 10000, 25000, 50000, 100000]) AS k) UNION ALL
      SELECT DISTINCT model, n, least(greatest(1, n // d), n) FROM (SELECT DISTINCT model, n FROM r), (SELECT unnest([50, 20, 10]) AS d)),
g AS (SELECT DISTINCT model, k FROM t WHERE k > 0),
a AS (SELECT r.model, g.k, CASE WHEN r.npos > 0 THEN r.hits / r.npos END AS recall, r.hits / g.k AS precision
      FROM r JOIN g ON r.model = g.model AND r.rk = g.k),
l AS (SELECT model, k, 'recall' AS metric, round(recall, 4) AS v FROM a UNION ALL SELECT model, k, 'precision', round(precision, 4) FROM a)
SELECT metric, k::BIGINT AS k, max(v) FILTER (WHERE model = 'gbt_v2') AS gbt_v2, max(v) FILTER (WHERE model = 'forest_v1') AS forest_v1,
       max(v) FILTER (WHERE model = 'logit_v0') AS logit_v0
FROM l GROUP BY metric, k
