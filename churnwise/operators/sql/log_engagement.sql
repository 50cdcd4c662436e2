-- Completion rate from mean plays and coefficient of variation of seconds.
WITH g AS (
  SELECT *, coalesce(num_25, 0) + coalesce(num_50, 0) + coalesce(num_75, 0) + coalesce(num_985, 0) + coalesce(num_100, 0) AS plays
  FROM listening_logs),
u AS (SELECT msno, avg(num_100) AS m100, avg(plays) AS mplays, stddev_samp(total_secs) AS sd, avg(total_secs) AS mu FROM g GROUP BY msno)
SELECT msno, CASE WHEN m100 IS NOT NULL THEN least(1.0, m100 / (mplays + 0.000001)) END AS completion_rate,
       sd / (mu + 0.000001) AS activity_cv
FROM u
