-- Completion ratio from totals, seconds per active day and usage spread.
WITH g AS (
  SELECT *, coalesce(num_25, 0) + coalesce(num_50, 0) + coalesce(num_75, 0) + coalesce(num_985, 0) + coalesce(num_100, 0) AS plays,
         CASE WHEN regexp_full_match(date, '[0-9]{8}') THEN try_strptime(date, '%Y%m%d')::DATE END AS d
  FROM listening_logs)
SELECT msno, least(1.0, coalesce(sum(num_100), 0) / (sum(plays) + 0.000001)) AS completion_ratio,
       coalesce(sum(total_secs), 0) / (count(DISTINCT d) + 0.000001) AS avg_secs_per_active_day,
       stddev_samp(total_secs) AS std_usage
FROM g GROUP BY msno
