-- Payment rows whose values, txn_seq aside, occur more than once.
SELECT * FROM (
  SELECT *, count(*) OVER (PARTITION BY msno, payment_method_id, payment_plan_days, plan_list_price, actual_amount_paid, is_auto_renew,
                                        transaction_date, membership_expire_date, is_cancel) AS group_size
  FROM payment_events) WHERE group_size > 1
