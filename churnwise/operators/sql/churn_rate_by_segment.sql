-- Users, churners, churn rate and lift per value of member and last-payment attributes.
WITH kept AS (
  SELECT * FROM (SELECT *, CASE WHEN regexp_full_match(transaction_date, '[0-9]{8}') THEN try_strptime(transaction_date, '%Y%m%d')::DATE END AS d
                 FROM payment_events WHERE msno IN (SELECT msno FROM churn_labels))
  WHERE d <= DATE '2017-02-28'),
ta AS (
  SELECT msno, max(CASE WHEN is_cancel = 1 THEN 1 WHEN is_cancel IS NOT NULL THEN 0 END) AS has_cancelled,
         arg_max(is_auto_renew, txn_seq) FILTER (WHERE is_auto_renew IS NOT NULL) AS auto_renew_last,
         arg_max(payment_plan_days, txn_seq) FILTER (WHERE payment_plan_days IS NOT NULL) AS payment_plan_days_last
  FROM kept GROUP BY msno),
u AS (
  SELECT l.is_churn, m.city, coalesce(m.gender, 'unknown') AS gender, m.registered_via, ta.auto_renew_last, ta.payment_plan_days_last,
         CASE WHEN ta.msno IS NULL THEN 0 ELSE ta.has_cancelled END AS has_cancelled, CASE WHEN ta.msno IS NULL THEN 0 ELSE 1 END AS has_txn_history
  FROM churn_labels l LEFT JOIN member_profiles m USING (msno) LEFT JOIN ta USING (msno)),
s AS (
  SELECT 'city' AS segment, city::VARCHAR AS value, is_churn FROM u UNION ALL SELECT 'gender', gender, is_churn FROM u
  UNION ALL SELECT 'registered_via', registered_via::VARCHAR, is_churn FROM u UNION ALL SELECT 'auto_renew_last', auto_renew_last::VARCHAR, is_churn FROM u
  UNION ALL SELECT 'payment_plan_days_last', payment_plan_days_last::VARCHAR, is_churn FROM u
  UNION ALL SELECT 'has_cancelled', has_cancelled::VARCHAR, is_churn FROM u UNION ALL SELECT 'has_txn_history', has_txn_history::VARCHAR, is_churn FROM u)
SELECT segment, value, count(*) AS users, sum(is_churn)::BIGINT AS churners, sum(is_churn) / count(*) AS churn_rate,
       (sum(is_churn) / count(*)) / (SELECT avg(is_churn) FROM u) AS lift
FROM s GROUP BY segment, value
