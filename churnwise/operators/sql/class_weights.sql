-- Balanced and positive-only class weights over the training users.
WITH c AS (SELECT is_churn, count(*) AS n FROM churn_labels GROUP BY is_churn),
t AS (SELECT ceil(0.2 * (SELECT count(*) FROM churn_labels))::BIGINT AS h, (SELECT count(*) FROM churn_labels) AS total),
q0 AS (SELECT is_churn, (h * n) // total AS fl, (h * n) % total AS rem, h FROM c, t),
q AS (SELECT is_churn, fl + CASE WHEN row_number() OVER (ORDER BY rem DESC, is_churn DESC) <= h - sum(fl) OVER () THEN 1 ELSE 0 END AS quota FROM q0),
r AS (SELECT msno, is_churn, row_number() OVER (PARTITION BY is_churn ORDER BY md5('42:' || msno), msno) AS rk FROM churn_labels),
tr AS (SELECT r.is_churn FROM r JOIN q USING (is_churn) WHERE r.rk > q.quota),
k AS (SELECT is_churn, count(*) AS n FROM tr GROUP BY is_churn)
SELECT is_churn, n, (SELECT count(*) FROM tr) / (2.0 * n) AS balanced_weight,
       CASE WHEN is_churn = 1 THEN (SELECT count(*) FROM tr WHERE is_churn = 0) / greatest(1, (SELECT count(*) FROM tr WHERE is_churn = 1))::DOUBLE ELSE 1.0 END AS positive_weight
FROM k
