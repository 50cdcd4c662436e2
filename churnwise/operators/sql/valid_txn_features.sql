-- Features over non-cancelled payments per labelled payer.
WITH p AS (
  SELECT *, CASE WHEN regexp_full_match(transaction_date, '[0-9]{8}') THEN try_strptime(transaction_date, '%Y%m%d')::DATE END AS d,
         CASE WHEN regexp_full_match(membership_expire_date, '[0-9]{8}') THEN try_strptime(membership_expire_date, '%Y%m%d')::DATE END AS e
  FROM payment_events WHERE msno IN (SELECT msno FROM churn_labels))
SELECT msno,
       count(*) FILTER (WHERE is_cancel = 0) AS valid_txn_count,
       date_diff('day', max(d) FILTER (WHERE is_cancel = 0), max(e))::INT AS txn_recency_days,
       quantile_cont(payment_plan_days, 0.5) FILTER (WHERE is_cancel = 0)::DOUBLE AS plan_days_median,
       arg_max(payment_plan_days, (d, txn_seq)) FILTER (WHERE is_cancel = 0 AND payment_plan_days IS NOT NULL AND d IS NOT NULL) AS last_plan_days,
       avg(plan_list_price) FILTER (WHERE is_cancel = 0) AS avg_plan_price
FROM p GROUP BY msno
