-- Latest expiries, largest amounts and longest plans, ties to the smaller txn_seq.
WITH p AS (SELECT txn_seq, msno, CASE WHEN regexp_full_match(membership_expire_date, '[0-9]{8}') THEN try_strptime(membership_expire_date, '%Y%m%d')::DATE END AS membership_expire_date, actual_amount_paid, payment_plan_days FROM payment_events)
SELECT * FROM (SELECT 'expiry' AS list_name, row_number() OVER (ORDER BY membership_expire_date DESC, txn_seq)::INT AS position, * FROM p WHERE membership_expire_date IS NOT NULL) WHERE position <= 40
UNION ALL
SELECT * FROM (SELECT 'amount' AS list_name, row_number() OVER (ORDER BY actual_amount_paid DESC, txn_seq)::INT AS position, * FROM p WHERE actual_amount_paid IS NOT NULL) WHERE position <= 10
UNION ALL
SELECT * FROM (SELECT 'plan_days' AS list_name, row_number() OVER (ORDER BY payment_plan_days DESC, txn_seq)::INT AS position, * FROM p WHERE payment_plan_days IS NOT NULL) WHERE position <= 30
