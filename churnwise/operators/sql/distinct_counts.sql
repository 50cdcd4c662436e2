-- Exact distinct non-null values per column.
SELECT 'churn_labels' AS table_name, 'msno' AS column_name, count(*) AS rows, count(DISTINCT msno) AS distinct_values FROM churn_labels
UNION ALL
SELECT 'churn_labels' AS table_name, 'is_churn' AS column_name, count(*) AS rows, count(DISTINCT is_churn) AS distinct_values FROM churn_labels
UNION ALL
SELECT 'member_profiles' AS table_name, 'msno' AS column_name, count(*) AS rows, count(DISTINCT msno) AS distinct_values FROM member_profiles
UNION ALL
SELECT 'member_profiles' AS table_name, 'city' AS column_name, count(*) AS rows, count(DISTINCT city) AS distinct_values FROM member_profiles
UNION ALL
SELECT 'member_profiles' AS table_name, 'bd' AS column_name, count(*) AS rows, count(DISTINCT bd) AS distinct_values FROM member_profiles
UNION ALL
SELECT 'member_profiles' AS table_name, 'gender' AS column_name, count(*) AS rows, count(DISTINCT gender) AS distinct_values FROM member_profiles
UNION ALL
SELECT 'member_profiles' AS table_name, 'registered_via' AS column_name, count(*) AS rows, count(DISTINCT registered_via) AS distinct_values FROM member_profiles
UNION ALL
SELECT 'member_profiles' AS table_name, 'registration_init_time' AS column_name, count(*) AS rows, count(DISTINCT registration_init_time) AS distinct_values FROM member_profiles
UNION ALL
SELECT 'payment_events' AS table_name, 'txn_seq' AS column_name, count(*) AS rows, count(DISTINCT txn_seq) AS distinct_values FROM payment_events
UNION ALL
SELECT 'payment_events' AS table_name, 'msno' AS column_name, count(*) AS rows, count(DISTINCT msno) AS distinct_values FROM payment_events
UNION ALL
SELECT 'payment_events' AS table_name, 'payment_method_id' AS column_name, count(*) AS rows, count(DISTINCT payment_method_id) AS distinct_values FROM payment_events
UNION ALL
SELECT 'payment_events' AS table_name, 'payment_plan_days' AS column_name, count(*) AS rows, count(DISTINCT payment_plan_days) AS distinct_values FROM payment_events
UNION ALL
SELECT 'payment_events' AS table_name, 'plan_list_price' AS column_name, count(*) AS rows, count(DISTINCT plan_list_price) AS distinct_values FROM payment_events
UNION ALL
SELECT 'payment_events' AS table_name, 'actual_amount_paid' AS column_name, count(*) AS rows, count(DISTINCT actual_amount_paid) AS distinct_values FROM payment_events
UNION ALL
SELECT 'payment_events' AS table_name, 'is_auto_renew' AS column_name, count(*) AS rows, count(DISTINCT is_auto_renew) AS distinct_values FROM payment_events
UNION ALL
SELECT 'payment_events' AS table_name, 'transaction_date' AS column_name, count(*) AS rows, count(DISTINCT transaction_date) AS distinct_values FROM payment_events
UNION ALL
SELECT 'payment_events' AS table_name, 'membership_expire_date' AS column_name, count(*) AS rows, count(DISTINCT membership_expire_date) AS distinct_values FROM payment_events
UNION ALL
SELECT 'payment_events' AS table_name, 'is_cancel' AS column_name, count(*) AS rows, count(DISTINCT is_cancel) AS distinct_values FROM payment_events
UNION ALL
SELECT 'listening_logs' AS table_name, 'msno' AS column_name, count(*) AS rows, count(DISTINCT msno) AS distinct_values FROM listening_logs
UNION ALL
SELECT 'listening_logs' AS table_name, 'date' AS column_name, count(*) AS rows, count(DISTINCT date) AS distinct_values FROM listening_logs
UNION ALL
SELECT 'listening_logs' AS table_name, 'num_25' AS column_name, count(*) AS rows, count(DISTINCT num_25) AS distinct_values FROM listening_logs
UNION ALL
SELECT 'listening_logs' AS table_name, 'num_50' AS column_name, count(*) AS rows, count(DISTINCT num_50) AS distinct_values FROM listening_logs
UNION ALL
SELECT 'listening_logs' AS table_name, 'num_75' AS column_name, count(*) AS rows, count(DISTINCT num_75) AS distinct_values FROM listening_logs
UNION ALL
SELECT 'listening_logs' AS table_name, 'num_985' AS column_name, count(*) AS rows, count(DISTINCT num_985) AS distinct_values FROM listening_logs
UNION ALL
SELECT 'listening_logs' AS table_name, 'num_100' AS column_name, count(*) AS rows, count(DISTINCT num_100) AS distinct_values FROM listening_logs
UNION ALL
SELECT 'listening_logs' AS table_name, 'num_unq' AS column_name, count(*) AS rows, count(DISTINCT num_unq) AS distinct_values FROM listening_logs
UNION ALL
SELECT 'listening_logs' AS table_name, 'total_secs' AS column_name, count(*) AS rows, count(DISTINCT total_secs) AS distinct_values FROM listening_logs
UNION ALL
SELECT 'listening_logs' AS table_name, 'loaded_at' AS column_name, count(*) AS rows, count(DISTINCT loaded_at) AS distinct_values FROM listening_logs
UNION ALL
SELECT 'model_scores' AS table_name, 'model' AS column_name, count(*) AS rows, count(DISTINCT model) AS distinct_values FROM model_scores
UNION ALL
SELECT 'model_scores' AS table_name, 'msno' AS column_name, count(*) AS rows, count(DISTINCT msno) AS distinct_values FROM model_scores
UNION ALL
SELECT 'model_scores' AS table_name, 'score' AS column_name, count(*) AS rows, count(DISTINCT score) AS distinct_values FROM model_scores
