-- Latest valid membership expiry per labelled user over all payments.
SELECT msno, max(CASE WHEN regexp_full_match(membership_expire_date, '[0-9]{8}') THEN try_strptime(membership_expire_date, '%Y%m%d')::DATE END) AS cutoff_date
FROM payment_events WHERE msno IN (SELECT msno FROM churn_labels)
GROUP BY msno HAVING cutoff_date IS NOT NULL
