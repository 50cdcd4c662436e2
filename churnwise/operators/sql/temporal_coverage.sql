-- Valid date range, users, rows and undated rows of the dated tables.
WITH p AS (SELECT msno, CASE WHEN regexp_full_match(transaction_date, '[0-9]{8}') THEN try_strptime(transaction_date, '%Y%m%d')::DATE END AS d FROM payment_events), l AS (SELECT msno, CASE WHEN regexp_full_match(date, '[0-9]{8}') THEN try_strptime(date, '%Y%m%d')::DATE END AS d FROM listening_logs)
SELECT 'payment_events' AS table_name, min(d) AS first_date, max(d) AS last_date, count(DISTINCT msno) AS users, count(*) AS rows, count(*) FILTER (WHERE d IS NULL) AS bad_dates FROM p
UNION ALL
SELECT 'listening_logs', min(d), max(d), count(DISTINCT msno), count(*), count(*) FILTER (WHERE d IS NULL) FROM l
