-- Payments of labelled users dated on or before the cutoff.
WITH p AS (
  SELECT txn_seq, msno, payment_method_id, payment_plan_days, plan_list_price, actual_amount_paid, is_auto_renew,
         CASE WHEN regexp_full_match(transaction_date, '[0-9]{8}') THEN try_strptime(transaction_date, '%Y%m%d')::DATE END AS transaction_date,
         CASE WHEN regexp_full_match(membership_expire_date, '[0-9]{8}') THEN try_strptime(membership_expire_date, '%Y%m%d')::DATE END AS membership_expire_date,
         is_cancel
  FROM payment_events)
SELECT * FROM p WHERE transaction_date <= DATE '2017-02-28' AND msno IN (SELECT msno FROM churn_labels)
