-- Count, mean, sample std, min, exact quartiles and max of each numeric column.
SELECT 'churn_labels' AS table_name, 'is_churn' AS column_name, count(is_churn) AS count, avg(is_churn) AS mean, stddev_samp(is_churn) AS std, min(is_churn)::DOUBLE AS min, quantile_cont(is_churn, 0.25)::DOUBLE AS p25, quantile_cont(is_churn, 0.5)::DOUBLE AS p50, quantile_cont(is_churn, 0.75)::DOUBLE AS p75, max(is_churn)::DOUBLE AS max FROM churn_labels
UNION ALL
SELECT 'member_profiles' AS table_name, 'city' AS column_name, count(city) AS count, avg(city) AS mean, stddev_samp(city) AS std, min(city)::DOUBLE AS min, quantile_cont(city, 0.25)::DOUBLE AS p25, quantile_cont(city, 0.5)::DOUBLE AS p50, quantile_cont(city, 0.75)::DOUBLE AS p75, max(city)::DOUBLE AS max FROM member_profiles
UNION ALL
SELECT 'member_profiles' AS table_name, 'bd' AS column_name, count(bd) AS count, avg(bd) AS mean, stddev_samp(bd) AS std, min(bd)::DOUBLE AS min, quantile_cont(bd, 0.25)::DOUBLE AS p25, quantile_cont(bd, 0.5)::DOUBLE AS p50, quantile_cont(bd, 0.75)::DOUBLE AS p75, max(bd)::DOUBLE AS max FROM member_profiles
UNION ALL
SELECT 'member_profiles' AS table_name, 'registered_via' AS column_name, count(registered_via) AS count, avg(registered_via) AS mean, stddev_samp(registered_via) AS std, min(registered_via)::DOUBLE AS min, quantile_cont(registered_via, 0.25)::DOUBLE AS p25, quantile_cont(registered_via, 0.5)::DOUBLE AS p50, quantile_cont(registered_via, 0.75)::DOUBLE AS p75, max(registered_via)::DOUBLE AS max FROM member_profiles
UNION ALL
SELECT 'payment_events' AS table_name, 'txn_seq' AS column_name, count(txn_seq) AS count, avg(txn_seq) AS mean, stddev_samp(txn_seq) AS std, min(txn_seq)::DOUBLE AS min, quantile_cont(txn_seq, 0.25)::DOUBLE AS p25, quantile_cont(txn_seq, 0.5)::DOUBLE AS p50, quantile_cont(txn_seq, 0.75)::DOUBLE AS p75, max(txn_seq)::DOUBLE AS max FROM payment_events
UNION ALL
SELECT 'payment_events' AS table_name, 'payment_method_id' AS column_name, count(payment_method_id) AS count, avg(payment_method_id) AS mean, stddev_samp(payment_method_id) AS std, min(payment_method_id)::DOUBLE AS min, quantile_cont(payment_method_id, 0.25)::DOUBLE AS p25, quantile_cont(payment_method_id, 0.5)::DOUBLE AS p50, quantile_cont(payment_method_id, 0.75)::DOUBLE AS p75, max(payment_method_id)::DOUBLE AS max FROM payment_events
UNION ALL
SELECT 'payment_events' AS table_name, 'payment_plan_days' AS column_name, count(payment_plan_days) AS count, avg(payment_plan_days) AS mean, stddev_samp(payment_plan_days) AS std, min(payment_plan_days)::DOUBLE AS min, quantile_cont(payment_plan_days, 0.25)::DOUBLE AS p25, quantile_cont(payment_plan_days, 0.5)::DOUBLE AS p50, quantile_cont(payment_plan_days, 0.75)::DOUBLE AS p75, max(payment_plan_days)::DOUBLE AS max FROM payment_events
UNION ALL
SELECT 'payment_events' AS table_name, 'plan_list_price' AS column_name, count(plan_list_price) AS count, avg(plan_list_price) AS mean, stddev_samp(plan_list_price) AS std, min(plan_list_price)::DOUBLE AS min, quantile_cont(plan_list_price, 0.25)::DOUBLE AS p25, quantile_cont(plan_list_price, 0.5)::DOUBLE AS p50, quantile_cont(plan_list_price, 0.75)::DOUBLE AS p75, max(plan_list_price)::DOUBLE AS max FROM payment_events
UNION ALL
SELECT 'payment_events' AS table_name, 'actual_amount_paid' AS column_name, count(actual_amount_paid) AS count, avg(actual_amount_paid) AS mean, stddev_samp(actual_amount_paid) AS std, min(actual_amount_paid)::DOUBLE AS min, quantile_cont(actual_amount_paid, 0.25)::DOUBLE AS p25, quantile_cont(actual_amount_paid, 0.5)::DOUBLE AS p50, quantile_cont(actual_amount_paid, 0.75)::DOUBLE AS p75, max(actual_amount_paid)::DOUBLE AS max FROM payment_events
UNION ALL
SELECT 'payment_events' AS table_name, 'is_auto_renew' AS column_name, count(is_auto_renew) AS count, avg(is_auto_renew) AS mean, stddev_samp(is_auto_renew) AS std, min(is_auto_renew)::DOUBLE AS min, quantile_cont(is_auto_renew, 0.25)::DOUBLE AS p25, quantile_cont(is_auto_renew, 0.5)::DOUBLE AS p50, quantile_cont(is_auto_renew, 0.75)::DOUBLE AS p75, max(is_auto_renew)::DOUBLE AS max FROM payment_events
UNION ALL
SELECT 'payment_events' AS table_name, 'is_cancel' AS column_name, count(is_cancel) AS count, avg(is_cancel) AS mean, stddev_samp(is_cancel) AS std, min(is_cancel)::DOUBLE AS min, quantile_cont(is_cancel, 0.25)::DOUBLE AS p25, quantile_cont(is_cancel, 0.5)::DOUBLE AS p50, quantile_cont(is_cancel, 0.75)::DOUBLE AS p75, max(is_cancel)::DOUBLE AS max FROM payment_events
UNION ALL
SELECT 'listening_logs' AS table_name, 'num_25' AS column_name, count(num_25) AS count, avg(num_25) AS mean, stddev_samp(num_25) AS std, min(num_25)::DOUBLE AS min, quantile_cont(num_25, 0.25)::DOUBLE AS p25, quantile_cont(num_25, 0.5)::DOUBLE AS p50, quantile_cont(num_25, 0.75)::DOUBLE AS p75, max(num_25)::DOUBLE AS max FROM listening_logs
UNION ALL
SELECT 'listening_logs' AS table_name, 'num_50' AS column_name, count(num_50) AS count, avg(num_50) AS mean, stddev_samp(num_50) AS std, min(num_50)::DOUBLE AS min, quantile_cont(num_50, 0.25)::DOUBLE AS p25, quantile_cont(num_50, 0.5)::DOUBLE AS p50, quantile_cont(num_50, 0.75)::DOUBLE AS p75, max(num_50)::DOUBLE AS max FROM listening_logs
UNION ALL
SELECT 'listening_logs' AS table_name, 'num_75' AS column_name, count(num_75) AS count, avg(num_75) AS mean, stddev_samp(num_75) AS std, min(num_75)::DOUBLE AS min, quantile_cont(num_75, 0.25)::DOUBLE AS p25, quantile_cont(num_75, 0.5)::DOUBLE AS p50, quantile_cont(num_75, 0.75)::DOUBLE AS p75, max(num_75)::DOUBLE AS max FROM listening_logs
UNION ALL
SELECT 'listening_logs' AS table_name, 'num_985' AS column_name, count(num_985) AS count, avg(num_985) AS mean, stddev_samp(num_985) AS std, min(num_985)::DOUBLE AS min, quantile_cont(num_985, 0.25)::DOUBLE AS p25, quantile_cont(num_985, 0.5)::DOUBLE AS p50, quantile_cont(num_985, 0.75)::DOUBLE AS p75, max(num_985)::DOUBLE AS max FROM listening_logs
UNION ALL
SELECT 'listening_logs' AS table_name, 'num_100' AS column_name, count(num_100) AS count, avg(num_100) AS mean, stddev_samp(num_100) AS std, min(num_100)::DOUBLE AS min, quantile_cont(num_100, 0.25)::DOUBLE AS p25, quantile_cont(num_100, 0.5)::DOUBLE AS p50, quantile_cont(num_100, 0.75)::DOUBLE AS p75, max(num_100)::DOUBLE AS max FROM listening_logs
UNION ALL
SELECT 'listening_logs' AS table_name, 'num_unq' AS column_name, count(num_unq) AS count, avg(num_unq) AS mean, stddev_samp(num_unq) AS std, min(num_unq)::DOUBLE AS min, quantile_cont(num_unq, 0.25)::DOUBLE AS p25, quantile_cont(num_unq, 0.5)::DOUBLE AS p50, quantile_cont(num_unq, 0.75)::DOUBLE AS p75, max(num_unq)::DOUBLE AS max FROM listening_logs
UNION ALL
SELECT 'listening_logs' AS table_name, 'total_secs' AS column_name, count(total_secs) AS count, avg(total_secs) AS mean, stddev_samp(total_secs) AS std, min(total_secs)::DOUBLE AS min, quantile_cont(total_secs, 0.25)::DOUBLE AS p25, quantile_cont(total_secs, 0.5)::DOUBLE AS p50, quantile_cont(total_secs, 0.75)::DOUBLE AS p75, max(total_secs)::DOUBLE AS max FROM listening_logs
UNION ALL
SELECT 'model_scores' AS table_name, 'score' AS column_name, count(score) AS count, avg(score) AS mean, stddev_samp(score) AS std, min(score)::DOUBLE AS min, quantile_cont(score, 0.25)::DOUBLE AS p25, quantile_cont(score, 0.5)::DOUBLE AS p50, quantile_cont(score, 0.75)::DOUBLE AS p75, max(score)::DOUBLE AS max FROM model_scores
