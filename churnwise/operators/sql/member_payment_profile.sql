-- Raw member attributes beside whole-history payment profiles per labelled user.
WITH p AS (
  SELECT *, CASE WHEN regexp_full_match(transaction_date, '[0-9]{8}') THEN try_strptime(transaction_date, '%Y%m%d')::DATE END AS d,
         CASE WHEN regexp_full_match(membership_expire_date, '[0-9]{8}') THEN try_strptime(membership_expire_date, '%Y%m%d')::DATE END AS e
  FROM payment_events),
h AS (
  SELECT msno, count(*) AS txn_count, count(*) FILTER (WHERE is_cancel = 1) AS cancel_count,
         CASE WHEN count(*) FILTER (WHERE is_cancel = 1) > 0 THEN 1 ELSE 0 END AS has_cancelled,
         count(*) FILTER (WHERE is_auto_renew = 1) AS auto_renew_count,
         CASE WHEN count(*) FILTER (WHERE is_auto_renew = 1) > 0 THEN 1 ELSE 0 END AS has_auto_renew,
         count(*) FILTER (WHERE is_cancel = 0) AS valid_txn_count,
         date_diff('day', max(d) FILTER (WHERE is_cancel = 0), max(e))::INT AS txn_recency_days,
         quantile_cont(payment_plan_days, 0.5) FILTER (WHERE is_cancel = 0)::DOUBLE AS plan_days_median,
         arg_max(payment_plan_days, (d, txn_seq)) FILTER (WHERE is_cancel = 0 AND payment_plan_days IS NOT NULL AND d IS NOT NULL) AS last_plan_days,
         avg(plan_list_price) FILTER (WHERE is_cancel = 0) AS avg_plan_price
  FROM p GROUP BY msno)
SELECT l.msno, l.is_churn, m.city, m.bd, m.gender, m.registered_via,
       h.txn_count, h.cancel_count, h.has_cancelled, h.auto_renew_count, h.has_auto_renew,
       h.valid_txn_count, h.txn_recency_days, h.plan_days_median, h.last_plan_days, h.avg_plan_price
FROM churn_labels l LEFT JOIN member_profiles m USING (msno) LEFT JOIN h USING (msno)
