-- Class-proportional sample of at most 200,000 training users.
WITH c AS (SELECT is_churn, count(*) AS n FROM churn_labels GROUP BY is_churn),
t AS (SELECT ceil(0.2 * (SELECT count(*) FROM churn_labels))::BIGINT AS h, (SELECT count(*) FROM churn_labels) AS total),
q0 AS (SELECT is_churn, (h * n) // total AS fl, (h * n) % total AS rem, h FROM c, t),
q AS (SELECT is_churn, fl + CASE WHEN row_number() OVER (ORDER BY rem DESC, is_churn DESC) <= h - sum(fl) OVER () THEN 1 ELSE 0 END AS quota FROM q0),
r AS (SELECT msno, is_churn, row_number() OVER (PARTITION BY is_churn ORDER BY md5('42:' || msno), msno) AS rk FROM churn_labels),
tr AS (SELECT r.msno, r.is_churn FROM r JOIN q USING (is_churn) WHERE r.rk > q.quota),
c2 AS (SELECT is_churn, count(*) AS n FROM tr GROUP BY is_churn),
t2 AS (SELECT least(200000, (SELECT count(*) FROM tr)) AS s, (SELECT count(*) FROM tr) AS total),
p0 AS (SELECT is_churn, (s * n) // total AS fl, (s * n) % total AS rem, s FROM c2, t2),
p AS (SELECT is_churn, fl + CASE WHEN row_number() OVER (ORDER BY rem DESC, is_churn DESC) <= s - sum(fl) OVER () THEN 1 ELSE 0 END AS quota FROM p0),
r2 AS (SELECT msno, is_churn, row_number() OVER (PARTITION BY is_churn ORDER BY md5('subsample:42:' || msno), msno) AS rk FROM tr)
SELECT r2.msno, r2.is_churn FROM r2 JOIN p USING (is_churn) WHERE r2.rk <= p.quota
