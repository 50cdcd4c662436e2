-- Labelled users found in each other table.
WITH b AS (SELECT DISTINCT msno FROM churn_labels),
o AS (SELECT DISTINCT 'member_profiles' AS table_name, msno FROM member_profiles UNION SELECT DISTINCT 'payment_events', msno FROM payment_events
      UNION SELECT DISTINCT 'listening_logs', msno FROM listening_logs UNION SELECT DISTINCT 'model_scores', msno FROM model_scores)
SELECT table_name, (SELECT count(*) FROM b) AS base_keys, count(*) AS other_keys, count(*) FILTER (WHERE msno IN (SELECT msno FROM b)) AS common,
       count(*) FILTER (WHERE msno IN (SELECT msno FROM b)) / (SELECT count(*) FROM b) AS share_of_base
FROM o GROUP BY table_name
