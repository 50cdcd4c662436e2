-- Every scored user ranked per model, with rounded probability and risk tier.
WITH s AS (SELECT model, msno, max(score) AS score FROM model_scores WHERE score IS NOT NULL GROUP BY model, msno),
sc AS (SELECT s.model, s.msno, l.is_churn, s.score FROM s JOIN churn_labels l USING (msno)),
q AS (SELECT model, quantile_cont(score, 0.75) AS p75, quantile_cont(score, 0.9) AS p90 FROM sc GROUP BY model),
tt AS (SELECT sc.*, q.p75, q.p90, CASE WHEN score >= p90 THEN 'high' WHEN score >= p75 THEN 'medium' ELSE 'low' END AS risk_tier
       FROM sc JOIN q USING (model))
SELECT model, msno, is_churn, round_even(score, 6) AS churn_proba, risk_tier,
       row_number() OVER (PARTITION BY model ORDER BY round_even(score, 6) DESC, msno ASC) AS rank
FROM tt
