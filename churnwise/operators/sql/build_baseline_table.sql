-- Member and payment baseline per labelled user, NULLs kept.
WITH kept AS (
  SELECT * FROM (SELECT *, CASE WHEN regexp_full_match(transaction_date, '[0-9]{8}') THEN try_strptime(transaction_date, '%Y%m%d')::DATE END AS d FROM payment_events WHERE msno IN (SELECT msno FROM churn_labels))
  WHERE d <= DATE '2017-02-28'),
ta AS (
  SELECT msno, count(*) AS txn_count, min(d) AS txn_first_date, max(d) AS txn_last_date,
         coalesce(sum(is_cancel), 0)::BIGINT AS cancel_count,
         max(CASE WHEN is_cancel = 1 THEN 1 WHEN is_cancel IS NOT NULL THEN 0 END) AS has_cancelled,
         date_diff('day', min(d), max(d))::INT AS days_between_first_last_txn,
         arg_max(is_auto_renew, txn_seq) FILTER (WHERE is_auto_renew IS NOT NULL) AS auto_renew_last,
         arg_max(payment_plan_days, txn_seq) FILTER (WHERE payment_plan_days IS NOT NULL) AS payment_plan_days_last,
         arg_max(plan_list_price, txn_seq) FILTER (WHERE plan_list_price IS NOT NULL) AS plan_list_price_last,
         arg_max(actual_amount_paid, txn_seq) FILTER (WHERE actual_amount_paid IS NOT NULL) AS actual_amount_paid_last,
         quantile_cont(payment_plan_days, 0.5)::DOUBLE AS payment_plan_days_median,
         quantile_cont(actual_amount_paid, 0.5)::DOUBLE AS actual_amount_paid_median
  FROM kept GROUP BY msno),
mem AS (
  SELECT l.msno, l.is_churn, m.city, CASE WHEN m.bd BETWEEN 0 AND 100 THEN m.bd END AS bd, coalesce(m.gender, 'unknown') AS gender,
         m.registered_via, date_diff('day', CASE WHEN regexp_full_match(m.registration_init_time, '[0-9]{8}') THEN try_strptime(m.registration_init_time, '%Y%m%d')::DATE END, DATE '2017-02-28')::INT AS days_since_registration
  FROM churn_labels l LEFT JOIN member_profiles m USING (msno)),
base AS (
  SELECT mem.*, ta.* EXCLUDE (msno), CASE WHEN ta.msno IS NULL THEN 0 ELSE 1 END AS has_txn_history,
         date_diff('day', ta.txn_last_date, DATE '2017-02-28') AS gap
  FROM mem LEFT JOIN ta USING (msno)),
usr AS (
  SELECT *, coalesce(gap, (SELECT coalesce(max(gap) + 1, 1) FROM base)) AS days_since_last_txn FROM base),
pay AS (
  SELECT *, CASE WHEN days_since_last_txn < 30 THEN 1 ELSE 0 END AS has_recent_txn,
         coalesce(txn_count, 0)::DOUBLE / (coalesce(days_between_first_last_txn, 0) + 1) AS txn_per_day,
         coalesce(actual_amount_paid_median, 0) AS avg_payment,
         greatest(0, coalesce(plan_list_price_last, 0) - coalesce(actual_amount_paid_last, 0)) AS price_discount,
         CASE WHEN payment_plan_days_last IS NOT NULL AND payment_plan_days_median IS NOT NULL
                   AND payment_plan_days_last = payment_plan_days_median THEN 1 ELSE 0 END AS plan_consistency
  FROM usr),
lg AS (SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{8}') THEN try_strptime(date, '%Y%m%d')::DATE END AS ld, coalesce(num_25, 0) + coalesce(num_50, 0) + coalesce(num_75, 0) + coalesce(num_985, 0) + coalesce(num_100, 0) AS plays FROM listening_logs),
lb AS (SELECT msno, min(ld) AS fd, max(ld) AS lastd FROM lg GROUP BY msno),
lw AS (SELECT lg.*, date_diff('day', lb.fd, lg.ld) AS ff, date_diff('day', lg.ld, lb.lastd) AS bl FROM lg JOIN lb USING (msno)),
la AS (
  SELECT msno, coalesce(sum(total_secs), 0) AS total_secs_sum, avg(total_secs) AS total_secs_mean, count(DISTINCT ld) AS active_days,
         coalesce(sum(num_100), 0) AS num_100_sum, coalesce(sum(num_unq), 0) AS num_unq_sum, avg(num_unq) AS num_unq_mean,
         CASE WHEN avg(num_100) IS NOT NULL THEN least(1.0, avg(num_100) / (avg(plays) + 0.000001)) END AS completion_rate,
         date_diff('day', max(ld), (SELECT max(ld) FROM lg)) AS days_since_last_log,
         CASE WHEN date_diff('day', max(ld), (SELECT max(ld) FROM lg)) <= 7 THEN 1 ELSE 0 END AS has_recent_activity,
         max(total_secs) AS peak_day_secs, stddev_samp(total_secs) / (avg(total_secs) + 0.000001) AS activity_cv,
         least(1.0, coalesce(sum(num_100), 0) / (sum(plays) + 0.000001)) AS completion_ratio,
         coalesce(sum(total_secs), 0) / (count(DISTINCT ld) + 0.000001) AS avg_secs_per_active_day,
         stddev_samp(total_secs) AS std_usage,
         coalesce(sum(coalesce(total_secs, 0)) FILTER (WHERE ff <= 9), 0) AS secs_first_10d,
         coalesce(sum(coalesce(total_secs, 0)) FILTER (WHERE bl <= 9), 0) AS secs_last_10d,
         coalesce(sum(plays) FILTER (WHERE ff <= 9), 0) AS plays_first_10d, coalesce(sum(plays) FILTER (WHERE bl <= 9), 0) AS plays_last_10d,
         coalesce(sum(coalesce(total_secs, 0)) FILTER (WHERE ff <= 29), 0) AS secs_first_30d,
         coalesce(sum(coalesce(total_secs, 0)) FILTER (WHERE bl <= 29), 0) AS secs_last_30d,
         coalesce(sum(plays) FILTER (WHERE ff <= 29), 0) AS plays_first_30d, coalesce(sum(plays) FILTER (WHERE bl <= 29), 0) AS plays_last_30d
  FROM lw GROUP BY msno),
lr AS (
  SELECT *, least(50.0, secs_last_10d / (secs_first_10d + 0.000001)) AS secs_10d_tail_head_ratio,
         least(50.0, plays_last_10d / (plays_first_10d + 0.000001)) AS plays_10d_tail_head_ratio,
         least(50.0, secs_last_30d / (secs_first_30d + 0.000001)) AS secs_30d_tail_head_ratio,
         least(50.0, plays_last_30d / (plays_first_30d + 0.000001)) AS plays_30d_tail_head_ratio
  FROM la),
cc AS (SELECT is_churn, count(*) AS n FROM churn_labels GROUP BY is_churn),
cq AS (SELECT is_churn, CASE WHEN (SELECT count(*) FROM churn_labels) < 2 THEN n ELSE greatest(1, floor(0.8 * n))::BIGINT END AS quota FROM cc),
cr AS (SELECT msno, is_churn, row_number() OVER (PARTITION BY is_churn ORDER BY md5('calibration:42:' || msno), msno) AS rk FROM churn_labels),
cal AS (SELECT cr.msno FROM cr JOIN cq USING (is_churn) WHERE cr.rk <= cq.quota),
med AS (SELECT coalesce(quantile_cont(coalesce(lr.total_secs_sum, 0), 0.5), 0) AS usage_median FROM cal LEFT JOIN lr USING (msno)),
allu AS (
  SELECT pay.*, lr.* EXCLUDE (msno),
         coalesce(lr.total_secs_sum, 0) <= (SELECT usage_median FROM med) AS low,
         coalesce(pay.auto_renew_last, 0) >= 0.5 AS renew
  FROM pay LEFT JOIN lr USING (msno)),
flg AS (
  SELECT *, CASE WHEN low AND NOT renew THEN 1 ELSE 0 END AS low_usage_no_autorenew,
         CASE WHEN NOT low AND renew THEN 1 ELSE 0 END AS high_usage_autorenew,
         CASE WHEN coalesce(has_recent_activity, 0) = 1 AND has_recent_txn = 1 THEN 1 ELSE 0 END AS recent_activity_recent_txn,
         CASE WHEN low AND has_recent_txn <> 1 THEN 1 ELSE 0 END AS low_usage_no_recent_txn
  FROM allu)
SELECT msno, is_churn, city, bd, gender, registered_via, days_since_registration, coalesce(txn_count, 0) AS txn_count, txn_first_date,
       txn_last_date, coalesce(cancel_count, 0)::BIGINT AS cancel_count, CASE WHEN has_txn_history = 0 THEN 0 ELSE has_cancelled END AS has_cancelled, days_between_first_last_txn,
       auto_renew_last, payment_plan_days_last, plan_list_price_last, actual_amount_paid_last, payment_plan_days_median,
       actual_amount_paid_median, has_txn_history
FROM base
