-- Per class, the floor(0.8 n) users (at least 1) with the smallest seeded md5.
WITH c AS (SELECT is_churn, count(*) AS n FROM churn_labels GROUP BY is_churn),
q AS (SELECT is_churn, CASE WHEN (SELECT count(*) FROM churn_labels) < 2 THEN n ELSE greatest(1, floor(0.8 * n))::BIGINT END AS quota FROM c),
r AS (SELECT msno, is_churn, row_number() OVER (PARTITION BY is_churn ORDER BY md5('calibration:42:' || msno), msno) AS rk FROM churn_labels)
SELECT r.msno, r.is_churn FROM r JOIN q USING (is_churn) WHERE r.rk <= q.quota
