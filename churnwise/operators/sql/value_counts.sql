-- Frequency, share and percent of each value of the categorical columns.
WITH u AS (
SELECT 'churn_labels' AS table_name, 'is_churn' AS column_name, is_churn::VARCHAR AS value, count(*) AS count, count(*) / sum(count(*)) OVER () AS share FROM churn_labels WHERE is_churn IS NOT NULL GROUP BY is_churn
UNION ALL
SELECT 'member_profiles' AS table_name, 'city' AS column_name, city::VARCHAR AS value, count(*) AS count, count(*) / sum(count(*)) OVER () AS share FROM member_profiles WHERE city IS NOT NULL GROUP BY city
UNION ALL
SELECT 'member_profiles' AS table_name, 'gender' AS column_name, gender::VARCHAR AS value, count(*) AS count, count(*) / sum(count(*)) OVER () AS share FROM member_profiles WHERE gender IS NOT NULL GROUP BY gender
UNION ALL
SELECT 'member_profiles' AS table_name, 'registered_via' AS column_name, registered_via::VARCHAR AS value, count(*) AS count, count(*) / sum(count(*)) OVER () AS share FROM member_profiles WHERE registered_via IS NOT NULL GROUP BY registered_via
UNION ALL
SELECT 'payment_events' AS table_name, 'payment_method_id' AS column_name, payment_method_id::VARCHAR AS value, count(*) AS count, count(*) / sum(count(*)) OVER () AS share FROM payment_events WHERE payment_method_id IS NOT NULL GROUP BY payment_method_id
UNION ALL
SELECT 'payment_events' AS table_name, 'payment_plan_days' AS column_name, payment_plan_days::VARCHAR AS value, count(*) AS count, count(*) / sum(count(*)) OVER () AS share FROM payment_events WHERE payment_plan_days IS NOT NULL GROUP BY payment_plan_days
UNION ALL
SELECT 'payment_events' AS table_name, 'is_auto_renew' AS column_name, is_auto_renew::VARCHAR AS value, count(*) AS count, count(*) / sum(count(*)) OVER () AS share FROM payment_events WHERE is_auto_renew IS NOT NULL GROUP BY is_auto_renew
UNION ALL
SELECT 'payment_events' AS table_name, 'is_cancel' AS column_name, is_cancel::VARCHAR AS value, count(*) AS count, count(*) / sum(count(*)) OVER () AS share FROM payment_events WHERE is_cancel IS NOT NULL GROUP BY is_cancel
)
SELECT *, round(share * 100, 2) AS percent FROM u
