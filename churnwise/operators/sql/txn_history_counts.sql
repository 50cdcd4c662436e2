-- Whole-history payment, cancellation and auto-renewal counts per paying user.
SELECT msno, count(*) AS txn_count, count(*) FILTER (WHERE is_cancel = 1) AS cancel_count,
       CASE WHEN count(*) FILTER (WHERE is_cancel = 1) > 0 THEN 1 ELSE 0 END AS has_cancelled,
       (count(*) FILTER (WHERE is_cancel = 1))::DOUBLE / count(*) AS cancel_ratio,
       count(*) FILTER (WHERE is_auto_renew = 1) AS auto_renew_count,
       CASE WHEN count(*) FILTER (WHERE is_auto_renew = 1) > 0 THEN 1 ELSE 0 END AS has_auto_renew
FROM payment_events GROUP BY msno
