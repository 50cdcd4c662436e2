-- Does expiry minus payment day equal the plan length?
WITH p AS (SELECT CASE WHEN regexp_full_match(transaction_date, '[0-9]{8}') THEN try_strptime(transaction_date, '%Y%m%d')::DATE END AS d, CASE WHEN regexp_full_match(membership_expire_date, '[0-9]{8}') THEN try_strptime(membership_expire_date, '%Y%m%d')::DATE END AS e, payment_plan_days FROM payment_events),
c AS (SELECT *, d IS NOT NULL AND e IS NOT NULL AND payment_plan_days IS NOT NULL AS comp FROM p)
SELECT count(*) AS rows, count(*) FILTER (WHERE comp) AS comparable, count(*) FILTER (WHERE comp AND date_diff('day', d, e) = payment_plan_days) AS matching,
       count(*) FILTER (WHERE comp AND date_diff('day', d, e) <> payment_plan_days) AS mismatching, count(*) FILTER (WHERE NOT comp) AS not_comparable
FROM c
