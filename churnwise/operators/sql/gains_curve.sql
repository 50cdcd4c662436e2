-- Cumulative recall every 1,000 users down the score ranking.
WITH s AS (SELECT model, msno, max(score) AS score FROM model_scores WHERE score IS NOT NULL GROUP BY model, msno),
sc AS (SELECT s.model, s.msno, l.is_churn, s.score FROM s JOIN churn_labels l USING (msno)),
r AS (SELECT model, msno, is_churn, row_number() OVER w AS rk, sum(is_churn) OVER w AS hits,
             count(*) OVER (PARTITION BY model) AS n, sum(is_churn) OVER (PARTITION BY model) AS npos
      FROM sc WINDOW w AS (PARTITION BY model ORDER BY score DESC, msno ASC ROWS UNBOUNDED PRECEDING))
SELECT model, rk::BIGINT AS k, hits::BIGINT AS hits, CASE WHEN npos > 0 THEN hits / npos END AS recall, rk / n AS random_recall
FROM r WHERE rk % 1000 = 0
