-- Rows and users per first failed check of the raw payment rows.
WITH c AS (
  SELECT msno, CASE WHEN CASE WHEN regexp_full_match(transaction_date, '[0-9]{8}') THEN try_strptime(transaction_date, '%Y%m%d')::DATE END IS NULL THEN 'bad_transaction_date'
                    WHEN CASE WHEN regexp_full_match(membership_expire_date, '[0-9]{8}') THEN try_strptime(membership_expire_date, '%Y%m%d')::DATE END IS NULL THEN 'bad_expire_date'
                    WHEN CASE WHEN regexp_full_match(membership_expire_date, '[0-9]{8}') THEN try_strptime(membership_expire_date, '%Y%m%d')::DATE END < CASE WHEN regexp_full_match(transaction_date, '[0-9]{8}') THEN try_strptime(transaction_date, '%Y%m%d')::DATE END THEN 'expire_before_payment'
                    WHEN txn_seq IS NULL OR msno IS NULL OR payment_method_id IS NULL OR payment_plan_days IS NULL OR plan_list_price IS NULL
                         OR actual_amount_paid IS NULL OR is_auto_renew IS NULL OR is_cancel IS NULL THEN 'null_field'
                    ELSE 'ok' END AS reason
  FROM payment_events)
SELECT reason, count(*) AS rows, count(DISTINCT msno) AS users FROM c GROUP BY reason
