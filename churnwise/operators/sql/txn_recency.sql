-- Days since the last kept payment, with the cohort sentinel for users without one.
WITH p AS (
  SELECT msno, CASE WHEN regexp_full_match(transaction_date, '[0-9]{8}') THEN try_strptime(transaction_date, '%Y%m%d')::DATE END AS d
  FROM payment_events WHERE msno IN (SELECT msno FROM churn_labels)),
a AS (SELECT msno, date_diff('day', max(d), DATE '2017-02-28') AS days FROM p WHERE d <= DATE '2017-02-28' GROUP BY msno),
f AS (SELECT l.msno, coalesce(a.days, (SELECT coalesce(max(days) + 1, 1) FROM a))::INT AS days_since_last_txn
      FROM churn_labels l LEFT JOIN a USING (msno))
SELECT msno, days_since_last_txn, CASE WHEN days_since_last_txn < 30 THEN 1 ELSE 0 END AS has_recent_txn FROM f
