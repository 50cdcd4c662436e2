-- Labelled users with cleaned member attributes and registration tenure.
SELECT l.msno, l.is_churn, m.city,
       CASE WHEN m.bd BETWEEN 0 AND 100 THEN m.bd END AS bd,
       coalesce(m.gender, 'unknown') AS gender,
       m.registered_via,
       CASE WHEN regexp_full_match(m.registration_init_time, '[0-9]{8}')
            THEN try_strptime(m.registration_init_time, '%Y%m%d')::DATE END AS registration_date,
       date_diff('day', CASE WHEN regexp_full_match(m.registration_init_time, '[0-9]{8}')
            THEN try_strptime(m.registration_init_time, '%Y%m%d')::DATE END, DATE '2017-02-28')::INT AS days_since_registration
FROM churn_labels l LEFT JOIN member_profiles m USING (msno)
