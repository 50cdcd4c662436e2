-- Median listening seconds over the calibration sample, silent users as 0.
WITH c AS (SELECT is_churn, count(*) AS n FROM churn_labels GROUP BY is_churn),
q AS (SELECT is_churn, CASE WHEN (SELECT count(*) FROM churn_labels) < 2 THEN n ELSE greatest(1, floor(0.8 * n))::BIGINT END AS quota FROM c),
r AS (SELECT msno, is_churn, row_number() OVER (PARTITION BY is_churn ORDER BY md5('calibration:42:' || msno), msno) AS rk FROM churn_labels),
s AS (SELECT r.msno FROM r JOIN q USING (is_churn) WHERE r.rk <= q.quota),
u AS (SELECT msno, coalesce(sum(total_secs), 0) AS v FROM listening_logs GROUP BY msno)
SELECT coalesce(quantile_cont(coalesce(u.v, 0), 0.5), 0)::DOUBLE AS usage_median FROM s LEFT JOIN u USING (msno)
