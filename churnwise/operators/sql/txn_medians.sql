-- Exact medians of plan days and amount paid over kept payments.
WITH p AS (
  SELECT *, CASE WHEN regexp_full_match(transaction_date, '[0-9]{8}') THEN try_strptime(transaction_date, '%Y%m%d')::DATE END AS d
  FROM payment_events WHERE msno IN (SELECT msno FROM churn_labels))
SELECT msno, quantile_cont(payment_plan_days, 0.5)::DOUBLE AS payment_plan_days_median,
       quantile_cont(actual_amount_paid, 0.5)::DOUBLE AS actual_amount_paid_median
FROM p WHERE d <= DATE '2017-02-28' GROUP BY msno
