-- Exact 75th and 90th percentile cut-offs and users per risk tier.
WITH s AS (SELECT model, msno, max(score) AS score FROM model_scores WHERE score IS NOT NULL GROUP BY model, msno),
sc AS (SELECT s.model, s.msno, l.is_churn, s.score FROM s JOIN churn_labels l USING (msno)),
q AS (SELECT model, quantile_cont(score, 0.75) AS p75, quantile_cont(score, 0.9) AS p90 FROM sc GROUP BY model),
tt AS (SELECT sc.*, q.p75, q.p90, CASE WHEN score >= p90 THEN 'high' WHEN score >= p75 THEN 'medium' ELSE 'low' END AS risk_tier
       FROM sc JOIN q USING (model)),
g AS (SELECT model, p75, p90, unnest(['high', 'medium', 'low']) AS risk_tier FROM q)
SELECT g.model, g.risk_tier, count(tt.msno) AS n_users, g.p75, g.p90
FROM g LEFT JOIN tt ON g.model = tt.model AND g.risk_tier = tt.risk_tier GROUP BY g.model, g.risk_tier, g.p75, g.p90
