-- Churn rate of labelled users with and without listening logs.
WITH j AS (SELECT l.is_churn, l.msno IN (SELECT msno FROM listening_logs) AS has FROM churn_labels l)
SELECT 'with_logs' AS "group", count(*) FILTER (WHERE has) AS users, count(*) FILTER (WHERE has) / count(*) AS share, avg(is_churn) FILTER (WHERE has) AS churn_rate FROM j
UNION ALL SELECT 'without_logs', count(*) FILTER (WHERE NOT has), count(*) FILTER (WHERE NOT has) / count(*), avg(is_churn) FILTER (WHERE NOT has) FROM j
UNION ALL SELECT 'all', count(*), 1.0, avg(is_churn) FROM j
