-- Per logged user: totals, means, active days, peak, spread and recency.
WITH g AS (
  SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{8}') THEN try_strptime(date, '%Y%m%d')::DATE END AS d FROM listening_logs),
u AS (
  SELECT msno, coalesce(sum(total_secs), 0)::DOUBLE AS total_secs_sum, avg(total_secs) AS total_secs_mean,
         coalesce(sum(num_100), 0)::BIGINT AS num_100_sum, coalesce(sum(num_unq), 0)::BIGINT AS num_unq_sum,
         avg(num_unq) AS num_unq_mean, count(DISTINCT d) AS active_days, max(total_secs) AS peak_day_secs,
         stddev_samp(total_secs) AS secs_std, max(d) AS last_d
  FROM g GROUP BY msno)
SELECT msno, total_secs_sum, total_secs_mean, num_100_sum, num_unq_sum, num_unq_mean, active_days, peak_day_secs, secs_std,
       date_diff('day', last_d, (SELECT max(d) FROM g))::INT AS days_since_last_log,
       CASE WHEN date_diff('day', last_d, (SELECT max(d) FROM g)) <= 7 THEN 1 ELSE 0 END AS has_recent_activity
FROM u
