-- Users held more than once by a user-level side of the feature join.
SELECT 'churn_labels' AS table_name, msno, count(*) AS copies FROM churn_labels GROUP BY msno HAVING count(*) > 1
UNION ALL
SELECT 'member_profiles', msno, count(*) FROM member_profiles GROUP BY msno HAVING count(*) > 1
