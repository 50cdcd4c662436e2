-- Non-null count, distinct values, most frequent value and its frequency per text column.
SELECT 'churn_labels' AS table_name, 'msno' AS column_name, (SELECT count(msno) FROM churn_labels) AS count, (SELECT count(DISTINCT msno) FROM churn_labels) AS unique, (SELECT msno FROM churn_labels WHERE msno IS NOT NULL GROUP BY msno ORDER BY count(*) DESC, msno LIMIT 1) AS top, (SELECT count(*) FROM churn_labels WHERE msno IS NOT NULL GROUP BY msno ORDER BY count(*) DESC, msno LIMIT 1) AS freq
UNION ALL
SELECT 'member_profiles' AS table_name, 'msno' AS column_name, (SELECT count(msno) FROM member_profiles) AS count, (SELECT count(DISTINCT msno) FROM member_profiles) AS unique, (SELECT msno FROM member_profiles WHERE msno IS NOT NULL GROUP BY msno ORDER BY count(*) DESC, msno LIMIT 1) AS top, (SELECT count(*) FROM member_profiles WHERE msno IS NOT NULL GROUP BY msno ORDER BY count(*) DESC, msno LIMIT 1) AS freq
UNION ALL
SELECT 'member_profiles' AS table_name, 'gender' AS column_name, (SELECT count(gender) FROM member_profiles) AS count, (SELECT count(DISTINCT gender) FROM member_profiles) AS unique, (SELECT gender FROM member_profiles WHERE gender IS NOT NULL GROUP BY gender ORDER BY count(*) DESC, gender LIMIT 1) AS top, (SELECT count(*) FROM member_profiles WHERE gender IS NOT NULL GROUP BY gender ORDER BY count(*) DESC, gender LIMIT 1) AS freq
UNION ALL
SELECT 'member_profiles' AS table_name, 'registration_init_time' AS column_name, (SELECT count(registration_init_time) FROM member_profiles) AS count, (SELECT count(DISTINCT registration_init_time) FROM member_profiles) AS unique, (SELECT registration_init_time FROM member_profiles WHERE registration_init_time IS NOT NULL GROUP BY registration_init_time ORDER BY count(*) DESC, registration_init_time LIMIT 1) AS top, (SELECT count(*) FROM member_profiles WHERE registration_init_time IS NOT NULL GROUP BY registration_init_time ORDER BY count(*) DESC, registration_init_time LIMIT 1) AS freq
UNION ALL
SELECT 'payment_events' AS table_name, 'msno' AS column_name, (SELECT count(msno) FROM payment_events) AS count, (SELECT count(DISTINCT msno) FROM payment_events) AS unique, (SELECT msno FROM payment_events WHERE msno IS NOT NULL GROUP BY msno ORDER BY count(*) DESC, msno LIMIT 1) AS top, (SELECT count(*) FROM payment_events WHERE msno IS NOT NULL GROUP BY msno ORDER BY count(*) DESC, msno LIMIT 1) AS freq
UNION ALL
SELECT 'payment_events' AS table_name, 'transaction_date' AS column_name, (SELECT count(transaction_date) FROM payment_events) AS count, (SELECT count(DISTINCT transaction_date) FROM payment_events) AS unique, (SELECT transaction_date FROM payment_events WHERE transaction_date IS NOT NULL GROUP BY transaction_date ORDER BY count(*) DESC, transaction_date LIMIT 1) AS top, (SELECT count(*) FROM payment_events WHERE transaction_date IS NOT NULL GROUP BY transaction_date ORDER BY count(*) DESC, transaction_date LIMIT 1) AS freq
UNION ALL
SELECT 'payment_events' AS table_name, 'membership_expire_date' AS column_name, (SELECT count(membership_expire_date) FROM payment_events) AS count, (SELECT count(DISTINCT membership_expire_date) FROM payment_events) AS unique, (SELECT membership_expire_date FROM payment_events WHERE membership_expire_date IS NOT NULL GROUP BY membership_expire_date ORDER BY count(*) DESC, membership_expire_date LIMIT 1) AS top, (SELECT count(*) FROM payment_events WHERE membership_expire_date IS NOT NULL GROUP BY membership_expire_date ORDER BY count(*) DESC, membership_expire_date LIMIT 1) AS freq
UNION ALL
SELECT 'listening_logs' AS table_name, 'msno' AS column_name, (SELECT count(msno) FROM listening_logs) AS count, (SELECT count(DISTINCT msno) FROM listening_logs) AS unique, (SELECT msno FROM listening_logs WHERE msno IS NOT NULL GROUP BY msno ORDER BY count(*) DESC, msno LIMIT 1) AS top, (SELECT count(*) FROM listening_logs WHERE msno IS NOT NULL GROUP BY msno ORDER BY count(*) DESC, msno LIMIT 1) AS freq
UNION ALL
SELECT 'listening_logs' AS table_name, 'date' AS column_name, (SELECT count(date) FROM listening_logs) AS count, (SELECT count(DISTINCT date) FROM listening_logs) AS unique, (SELECT date FROM listening_logs WHERE date IS NOT NULL GROUP BY date ORDER BY count(*) DESC, date LIMIT 1) AS top, (SELECT count(*) FROM listening_logs WHERE date IS NOT NULL GROUP BY date ORDER BY count(*) DESC, date LIMIT 1) AS freq
UNION ALL
SELECT 'model_scores' AS table_name, 'model' AS column_name, (SELECT count(model) FROM model_scores) AS count, (SELECT count(DISTINCT model) FROM model_scores) AS unique, (SELECT model FROM model_scores WHERE model IS NOT NULL GROUP BY model ORDER BY count(*) DESC, model LIMIT 1) AS top, (SELECT count(*) FROM model_scores WHERE model IS NOT NULL GROUP BY model ORDER BY count(*) DESC, model LIMIT 1) AS freq
UNION ALL
SELECT 'model_scores' AS table_name, 'msno' AS column_name, (SELECT count(msno) FROM model_scores) AS count, (SELECT count(DISTINCT msno) FROM model_scores) AS unique, (SELECT msno FROM model_scores WHERE msno IS NOT NULL GROUP BY msno ORDER BY count(*) DESC, msno LIMIT 1) AS top, (SELECT count(*) FROM model_scores WHERE msno IS NOT NULL GROUP BY msno ORDER BY count(*) DESC, msno LIMIT 1) AS freq
