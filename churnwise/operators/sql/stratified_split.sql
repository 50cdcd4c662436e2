-- 80/20 split with exact largest-remainder holdout quotas and md5 order per class.
WITH c AS (SELECT is_churn, count(*) AS n FROM churn_labels GROUP BY is_churn),
t AS (SELECT ceil(0.2 * (SELECT count(*) FROM churn_labels))::BIGINT AS h, (SELECT count(*) FROM churn_labels) AS total),
q0 AS (SELECT is_churn, (h * n) // total AS fl, (h * n) % total AS rem, h FROM c, t),
q AS (SELECT is_churn, fl + CASE WHEN row_number() OVER (ORDER BY rem DESC, is_churn DESC) <= h - sum(fl) OVER () THEN 1 ELSE 0 END AS quota FROM q0),
r AS (SELECT msno, is_churn, row_number() OVER (PARTITION BY is_churn ORDER BY md5('42:' || msno), msno) AS rk FROM churn_labels)
SELECT r.msno, r.is_churn, CASE WHEN r.rk <= q.quota THEN 'holdout' ELSE 'train' END AS split FROM r JOIN q USING (is_churn)
