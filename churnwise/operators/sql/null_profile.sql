-- Rows, type, non-null and null counts per column, ranked by nulls within each table.
WITH u AS (
SELECT 'churn_labels' AS table_name, 'msno' AS column_name, 'string' AS data_type, count(*) AS rows, count(msno) AS non_null, count(*) - count(msno) AS nulls FROM churn_labels
UNION ALL
SELECT 'churn_labels' AS table_name, 'is_churn' AS column_name, 'int' AS data_type, count(*) AS rows, count(is_churn) AS non_null, count(*) - count(is_churn) AS nulls FROM churn_labels
UNION ALL
SELECT 'member_profiles' AS table_name, 'msno' AS column_name, 'string' AS data_type, count(*) AS rows, count(msno) AS non_null, count(*) - count(msno) AS nulls FROM member_profiles
UNION ALL
SELECT 'member_profiles' AS table_name, 'city' AS column_name, 'int' AS data_type, count(*) AS rows, count(city) AS non_null, count(*) - count(city) AS nulls FROM member_profiles
UNION ALL
SELECT 'member_profiles' AS table_name, 'bd' AS column_name, 'int' AS data_type, count(*) AS rows, count(bd) AS non_null, count(*) - count(bd) AS nulls FROM member_profiles
UNION ALL
SELECT 'member_profiles' AS table_name, 'gender' AS column_name, 'string' AS data_type, count(*) AS rows, count(gender) AS non_null, count(*) - count(gender) AS nulls FROM member_profiles
UNION ALL
SELECT 'member_profiles' AS table_name, 'registered_via' AS column_name, 'int' AS data_type, count(*) AS rows, count(registered_via) AS non_null, count(*) - count(registered_via) AS nulls FROM member_profiles
UNION ALL
SELECT 'member_profiles' AS table_name, 'registration_init_time' AS column_name, 'string' AS data_type, count(*) AS rows, count(registration_init_time) AS non_null, count(*) - count(registration_init_time) AS nulls FROM member_profiles
UNION ALL
SELECT 'payment_events' AS table_name, 'txn_seq' AS column_name, 'bigint' AS data_type, count(*) AS rows, count(txn_seq) AS non_null, count(*) - count(txn_seq) AS nulls FROM payment_events
UNION ALL
SELECT 'payment_events' AS table_name, 'msno' AS column_name, 'string' AS data_type, count(*) AS rows, count(msno) AS non_null, count(*) - count(msno) AS nulls FROM payment_events
UNION ALL
SELECT 'payment_events' AS table_name, 'payment_method_id' AS column_name, 'int' AS data_type, count(*) AS rows, count(payment_method_id) AS non_null, count(*) - count(payment_method_id) AS nulls FROM payment_events
UNION ALL
SELECT 'payment_events' AS table_name, 'payment_plan_days' AS column_name, 'int' AS data_type, count(*) AS rows, count(payment_plan_days) AS non_null, count(*) - count(payment_plan_days) AS nulls FROM payment_events
UNION ALL
SELECT 'payment_events' AS table_name, 'plan_list_price' AS column_name, 'int' AS data_type, count(*) AS rows, count(plan_list_price) AS non_null, count(*) - count(plan_list_price) AS nulls FROM payment_events
UNION ALL
SELECT 'payment_events' AS table_name, 'actual_amount_paid' AS column_name, 'int' AS data_type, count(*) AS rows, count(actual_amount_paid) AS non_null, count(*) - count(actual_amount_paid) AS nulls FROM payment_events
UNION ALL
SELECT 'payment_events' AS table_name, 'is_auto_renew' AS column_name, 'int' AS data_type, count(*) AS rows, count(is_auto_renew) AS non_null, count(*) - count(is_auto_renew) AS nulls FROM payment_events
UNION ALL
SELECT 'payment_events' AS table_name, 'transaction_date' AS column_name, 'string' AS data_type, count(*) AS rows, count(transaction_date) AS non_null, count(*) - count(transaction_date) AS nulls FROM payment_events
UNION ALL
SELECT 'payment_events' AS table_name, 'membership_expire_date' AS column_name, 'string' AS data_type, count(*) AS rows, count(membership_expire_date) AS non_null, count(*) - count(membership_expire_date) AS nulls FROM payment_events
UNION ALL
SELECT 'payment_events' AS table_name, 'is_cancel' AS column_name, 'int' AS data_type, count(*) AS rows, count(is_cancel) AS non_null, count(*) - count(is_cancel) AS nulls FROM payment_events
UNION ALL
SELECT 'listening_logs' AS table_name, 'msno' AS column_name, 'string' AS data_type, count(*) AS rows, count(msno) AS non_null, count(*) - count(msno) AS nulls FROM listening_logs
UNION ALL
SELECT 'listening_logs' AS table_name, 'date' AS column_name, 'string' AS data_type, count(*) AS rows, count(date) AS non_null, count(*) - count(date) AS nulls FROM listening_logs
UNION ALL
SELECT 'listening_logs' AS table_name, 'num_25' AS column_name, 'int' AS data_type, count(*) AS rows, count(num_25) AS non_null, count(*) - count(num_25) AS nulls FROM listening_logs
UNION ALL
SELECT 'listening_logs' AS table_name, 'num_50' AS column_name, 'int' AS data_type, count(*) AS rows, count(num_50) AS non_null, count(*) - count(num_50) AS nulls FROM listening_logs
UNION ALL
SELECT 'listening_logs' AS table_name, 'num_75' AS column_name, 'int' AS data_type, count(*) AS rows, count(num_75) AS non_null, count(*) - count(num_75) AS nulls FROM listening_logs
UNION ALL
SELECT 'listening_logs' AS table_name, 'num_985' AS column_name, 'int' AS data_type, count(*) AS rows, count(num_985) AS non_null, count(*) - count(num_985) AS nulls FROM listening_logs
UNION ALL
SELECT 'listening_logs' AS table_name, 'num_100' AS column_name, 'int' AS data_type, count(*) AS rows, count(num_100) AS non_null, count(*) - count(num_100) AS nulls FROM listening_logs
UNION ALL
SELECT 'listening_logs' AS table_name, 'num_unq' AS column_name, 'int' AS data_type, count(*) AS rows, count(num_unq) AS non_null, count(*) - count(num_unq) AS nulls FROM listening_logs
UNION ALL
SELECT 'listening_logs' AS table_name, 'total_secs' AS column_name, 'double' AS data_type, count(*) AS rows, count(total_secs) AS non_null, count(*) - count(total_secs) AS nulls FROM listening_logs
UNION ALL
SELECT 'listening_logs' AS table_name, 'loaded_at' AS column_name, 'timestamp_ntz' AS data_type, count(*) AS rows, count(loaded_at) AS non_null, count(*) - count(loaded_at) AS nulls FROM listening_logs
UNION ALL
SELECT 'model_scores' AS table_name, 'model' AS column_name, 'string' AS data_type, count(*) AS rows, count(model) AS non_null, count(*) - count(model) AS nulls FROM model_scores
UNION ALL
SELECT 'model_scores' AS table_name, 'msno' AS column_name, 'string' AS data_type, count(*) AS rows, count(msno) AS non_null, count(*) - count(msno) AS nulls FROM model_scores
UNION ALL
SELECT 'model_scores' AS table_name, 'score' AS column_name, 'double' AS data_type, count(*) AS rows, count(score) AS non_null, count(*) - count(score) AS nulls FROM model_scores
)
SELECT *, nulls / rows AS null_share, row_number() OVER (PARTITION BY table_name ORDER BY nulls DESC, column_name)::INT AS null_rank FROM u
