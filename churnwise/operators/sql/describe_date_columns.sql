-- Count, mean, earliest, quartiles and latest of the valid dates in each date column.
WITH v AS (
  SELECT 'member_profiles' AS t, 'registration_init_time' AS c, CASE WHEN regexp_full_match("registration_init_time", '[0-9]{8}') THEN try_strptime("registration_init_time", '%Y%m%d')::DATE END AS d FROM member_profiles UNION ALL
  SELECT 'payment_events' AS t, 'transaction_date' AS c, CASE WHEN regexp_full_match("transaction_date", '[0-9]{8}') THEN try_strptime("transaction_date", '%Y%m%d')::DATE END AS d FROM payment_events UNION ALL
  SELECT 'payment_events' AS t, 'membership_expire_date' AS c, CASE WHEN regexp_full_match("membership_expire_date", '[0-9]{8}') THEN try_strptime("membership_expire_date", '%Y%m%d')::DATE END AS d FROM payment_events UNION ALL
  SELECT 'listening_logs' AS t, 'date' AS c, CASE WHEN regexp_full_match("date", '[0-9]{8}') THEN try_strptime("date", '%Y%m%d')::DATE END AS d FROM listening_logs),
n AS (SELECT *, (d - DATE '1970-01-01')::DOUBLE AS x FROM v)
SELECT t AS table_name, c AS column_name, count(d) AS count,
       TIMESTAMP '1970-01-01' + to_seconds(round(avg(x) * 86400)::BIGINT) AS mean, min(d) AS min,
       TIMESTAMP '1970-01-01' + to_seconds(round(quantile_cont(x, 0.25) * 86400)::BIGINT) AS p25,
       TIMESTAMP '1970-01-01' + to_seconds(round(quantile_cont(x, 0.5) * 86400)::BIGINT) AS p50,
       TIMESTAMP '1970-01-01' + to_seconds(round(quantile_cont(x, 0.75) * 86400)::BIGINT) AS p75, max(d) AS max
FROM n GROUP BY t, c
