-- Payment frequency, typical payment, discount and plan consistency per labelled user.
WITH p AS (
  SELECT *, CASE WHEN regexp_full_match(transaction_date, '[0-9]{8}') THEN try_strptime(transaction_date, '%Y%m%d')::DATE END AS d
  FROM payment_events WHERE msno IN (SELECT msno FROM churn_labels)),
a AS (
  SELECT msno, count(*) AS n, date_diff('day', min(d), max(d)) AS span,
         arg_max(payment_plan_days, txn_seq) FILTER (WHERE payment_plan_days IS NOT NULL) AS plan_last,
         arg_max(plan_list_price, txn_seq) FILTER (WHERE plan_list_price IS NOT NULL) AS list_last,
         arg_max(actual_amount_paid, txn_seq) FILTER (WHERE actual_amount_paid IS NOT NULL) AS paid_last,
         quantile_cont(payment_plan_days, 0.5) AS plan_med, quantile_cont(actual_amount_paid, 0.5) AS paid_med
  FROM p WHERE d <= DATE '2017-02-28' GROUP BY msno)
SELECT l.msno,
       coalesce(a.n, 0)::DOUBLE / (coalesce(a.span, 0) + 1) AS txn_per_day,
       coalesce(a.paid_med, 0)::DOUBLE AS avg_payment,
       greatest(0, coalesce(a.list_last, 0) - coalesce(a.paid_last, 0))::DOUBLE AS price_discount,
       CASE WHEN a.plan_last IS NOT NULL AND a.plan_med IS NOT NULL AND a.plan_last = a.plan_med THEN 1 ELSE 0 END AS plan_consistency
FROM churn_labels l LEFT JOIN a USING (msno)
