-- Per labelled user with kept payments: count, date span and cancellations.
WITH p AS (
  SELECT msno, is_cancel,
         CASE WHEN regexp_full_match(transaction_date, '[0-9]{8}') THEN try_strptime(transaction_date, '%Y%m%d')::DATE END AS d
  FROM payment_events WHERE msno IN (SELECT msno FROM churn_labels))
SELECT msno, count(*) AS txn_count, min(d) AS txn_first_date, max(d) AS txn_last_date,
       coalesce(sum(is_cancel), 0)::BIGINT AS cancel_count,
       max(CASE WHEN is_cancel = 1 THEN 1 WHEN is_cancel IS NOT NULL THEN 0 END) AS has_cancelled,
       date_diff('day', min(d), max(d))::INT AS days_between_first_last_txn
FROM p WHERE d <= DATE '2017-02-28' GROUP BY msno
