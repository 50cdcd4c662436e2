-- Capped tail-to-head ratios of seconds and plays at 10 and 30 days.
WITH g AS (
  SELECT msno, coalesce(total_secs, 0) AS s,
         coalesce(num_25, 0) + coalesce(num_50, 0) + coalesce(num_75, 0) + coalesce(num_985, 0) + coalesce(num_100, 0) AS p,
         CASE WHEN regexp_full_match(date, '[0-9]{8}') THEN try_strptime(date, '%Y%m%d')::DATE END AS d
  FROM listening_logs),
b AS (SELECT msno, min(d) AS f, max(d) AS l FROM g GROUP BY msno),
j AS (SELECT g.*, date_diff('day', b.f, g.d) AS ff, date_diff('day', g.d, b.l) AS bl FROM g JOIN b USING (msno)),
w AS (
  SELECT msno,
         coalesce(sum(s) FILTER (WHERE ff <= 9), 0) AS sf10, coalesce(sum(s) FILTER (WHERE bl <= 9), 0) AS sl10,
         coalesce(sum(p) FILTER (WHERE ff <= 9), 0) AS pf10, coalesce(sum(p) FILTER (WHERE bl <= 9), 0) AS pl10,
         coalesce(sum(s) FILTER (WHERE ff <= 29), 0) AS sf30, coalesce(sum(s) FILTER (WHERE bl <= 29), 0) AS sl30,
         coalesce(sum(p) FILTER (WHERE ff <= 29), 0) AS pf30, coalesce(sum(p) FILTER (WHERE bl <= 29), 0) AS pl30
  FROM j GROUP BY msno)
SELECT msno, least(50.0, sl10 / (sf10 + 0.000001)) AS secs_10d_tail_head_ratio, least(50.0, pl10 / (pf10 + 0.000001)) AS plays_10d_tail_head_ratio,
       least(50.0, sl30 / (sf30 + 0.000001)) AS secs_30d_tail_head_ratio, least(50.0, pl30 / (pf30 + 0.000001)) AS plays_30d_tail_head_ratio
FROM w
