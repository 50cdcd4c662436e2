-- Seconds and plays in each user's first and last 10 and 30 calendar days.
WITH g AS (
  SELECT msno, coalesce(total_secs, 0) AS s,
         coalesce(num_25, 0) + coalesce(num_50, 0) + coalesce(num_75, 0) + coalesce(num_985, 0) + coalesce(num_100, 0) AS p,
         CASE WHEN regexp_full_match(date, '[0-9]{8}') THEN try_strptime(date, '%Y%m%d')::DATE END AS d
  FROM listening_logs),
b AS (SELECT msno, min(d) AS f, max(d) AS l FROM g GROUP BY msno),
j AS (SELECT g.*, date_diff('day', b.f, g.d) AS ff, date_diff('day', g.d, b.l) AS bl FROM g JOIN b USING (msno))
SELECT msno,
       coalesce(sum(s) FILTER (WHERE ff <= 9), 0)::DOUBLE AS secs_first_10d, coalesce(sum(s) FILTER (WHERE bl <= 9), 0)::DOUBLE AS secs_last_10d,
       coalesce(sum(p) FILTER (WHERE ff <= 9), 0)::BIGINT AS plays_first_10d, coalesce(sum(p) FILTER (WHERE bl <= 9), 0)::BIGINT AS plays_last_10d,
       coalesce(sum(s) FILTER (WHERE ff <= 29), 0)::DOUBLE AS secs_first_30d, coalesce(sum(s) FILTER (WHERE bl <= 29), 0)::DOUBLE AS secs_last_30d,
       coalesce(sum(p) FILTER (WHERE ff <= 29), 0)::BIGINT AS plays_first_30d, coalesce(sum(p) FILTER (WHERE bl <= 29), 0)::BIGINT AS plays_last_30d
FROM j GROUP BY msno
