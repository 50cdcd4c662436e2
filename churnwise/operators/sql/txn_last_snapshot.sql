-- Last non-null value of four payment columns per labelled user, in delivery order.
WITH p AS (
  SELECT *, CASE WHEN regexp_full_match(transaction_date, '[0-9]{8}') THEN try_strptime(transaction_date, '%Y%m%d')::DATE END AS d
  FROM payment_events WHERE msno IN (SELECT msno FROM churn_labels))
SELECT msno,
       arg_max(is_auto_renew, txn_seq) FILTER (WHERE is_auto_renew IS NOT NULL) AS auto_renew_last,
       arg_max(payment_plan_days, txn_seq) FILTER (WHERE payment_plan_days IS NOT NULL) AS payment_plan_days_last,
       arg_max(plan_list_price, txn_seq) FILTER (WHERE plan_list_price IS NOT NULL) AS plan_list_price_last,
       arg_max(actual_amount_paid, txn_seq) FILTER (WHERE actual_amount_paid IS NOT NULL) AS actual_amount_paid_last
FROM p WHERE d <= DATE '2017-02-28' GROUP BY msno
