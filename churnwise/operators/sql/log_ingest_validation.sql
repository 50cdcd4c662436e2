-- Rows and users per first failed check of the raw log rows.
WITH c AS (
  SELECT msno, CASE WHEN CASE WHEN regexp_full_match(date, '[0-9]{8}') THEN try_strptime(date, '%Y%m%d')::DATE END IS NULL THEN 'bad_date'
                    WHEN total_secs IS NULL THEN 'null_secs'
                    WHEN total_secs < 0 THEN 'negative_secs'
                    WHEN num_25 IS NULL OR num_50 IS NULL OR num_75 IS NULL OR num_985 IS NULL OR num_100 IS NULL OR num_unq IS NULL THEN 'null_count'
                    WHEN num_25 < 0 OR num_50 < 0 OR num_75 < 0 OR num_985 < 0 OR num_100 < 0 OR num_unq < 0 THEN 'negative_count'
                    ELSE 'ok' END AS reason
  FROM listening_logs)
SELECT reason, count(*) AS rows, count(DISTINCT msno) AS users FROM c GROUP BY reason
