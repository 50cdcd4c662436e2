-- Whole-row duplicates of payments (txn_seq aside) and of log rows.
WITH l AS (SELECT count(*) AS n FROM listening_logs GROUP BY msno, date, num_25, num_50, num_75, num_985, num_100, num_unq, total_secs, loaded_at),
p2 AS (SELECT count(*) AS n FROM payment_events GROUP BY msno, payment_method_id, payment_plan_days, plan_list_price, actual_amount_paid, is_auto_renew, transaction_date, membership_expire_date, is_cancel)
SELECT 'payment_events' AS table_name, sum(n)::BIGINT AS rows, count(*) AS distinct_rows, (sum(n) - count(*))::BIGINT AS surplus_copies,
       count(*) FILTER (WHERE n > 1) AS duplicate_groups, coalesce(sum(n) FILTER (WHERE n > 1), 0)::BIGINT AS rows_in_duplicate_groups FROM p2
UNION ALL
SELECT 'listening_logs', sum(n)::BIGINT, count(*), (sum(n) - count(*))::BIGINT, count(*) FILTER (WHERE n > 1), coalesce(sum(n) FILTER (WHERE n > 1), 0)::BIGINT FROM l
