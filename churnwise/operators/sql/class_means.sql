-- Mean of each 44-table feature per churn class and their rounded ratio.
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
  FROM allu),
v2 AS (SELECT msno, is_churn, coalesce(txn_count, 0)::DOUBLE AS txn_count, coalesce(has_txn_history, 0)::DOUBLE AS has_txn_history, coalesce(auto_renew_last, 0)::DOUBLE AS auto_renew_last, coalesce(payment_plan_days_last, 0)::DOUBLE AS payment_plan_days_last, coalesce(plan_list_price_last, 0)::DOUBLE AS plan_list_price_last, coalesce(actual_amount_paid_last, 0)::DOUBLE AS actual_amount_paid_last, coalesce(cancel_count, 0)::DOUBLE AS cancel_count, coalesce(has_cancelled, 0)::DOUBLE AS has_cancelled, coalesce(days_since_registration, 0)::DOUBLE AS days_since_registration, coalesce(days_since_last_txn, 0)::DOUBLE AS days_since_last_txn, coalesce(has_recent_txn, 0)::DOUBLE AS has_recent_txn, coalesce(txn_per_day, 0)::DOUBLE AS txn_per_day, coalesce(avg_payment, 0)::DOUBLE AS avg_payment, coalesce(price_discount, 0)::DOUBLE AS price_discount, coalesce(plan_consistency, 0)::DOUBLE AS plan_consistency, coalesce(total_secs_sum, 0)::DOUBLE AS total_secs_sum, coalesce(total_secs_mean, 0)::DOUBLE AS total_secs_mean, coalesce(active_days, 0)::DOUBLE AS active_days, coalesce(num_100_sum, 0)::DOUBLE AS num_100_sum, coalesce(num_unq_sum, 0)::DOUBLE AS num_unq_sum, coalesce(num_unq_mean, 0)::DOUBLE AS num_unq_mean, coalesce(days_since_last_log, 0)::DOUBLE AS days_since_last_log, coalesce(has_recent_activity, 0)::DOUBLE AS has_recent_activity, coalesce(peak_day_secs, 0)::DOUBLE AS peak_day_secs, coalesce(activity_cv, 0)::DOUBLE AS activity_cv, coalesce(completion_ratio, 0)::DOUBLE AS completion_ratio, coalesce(avg_secs_per_active_day, 0)::DOUBLE AS avg_secs_per_active_day, coalesce(std_usage, 0)::DOUBLE AS std_usage, coalesce(secs_first_10d, 0)::DOUBLE AS secs_first_10d, coalesce(secs_last_10d, 0)::DOUBLE AS secs_last_10d, coalesce(secs_10d_tail_head_ratio, 0)::DOUBLE AS secs_10d_tail_head_ratio, coalesce(plays_first_10d, 0)::DOUBLE AS plays_first_10d, coalesce(plays_last_10d, 0)::DOUBLE AS plays_last_10d, coalesce(plays_10d_tail_head_ratio, 0)::DOUBLE AS plays_10d_tail_head_ratio, coalesce(secs_first_30d, 0)::DOUBLE AS secs_first_30d, coalesce(secs_last_30d, 0)::DOUBLE AS secs_last_30d, coalesce(secs_30d_tail_head_ratio, 0)::DOUBLE AS secs_30d_tail_head_ratio, coalesce(plays_first_30d, 0)::DOUBLE AS plays_first_30d, coalesce(plays_last_30d, 0)::DOUBLE AS plays_last_30d, coalesce(plays_30d_tail_head_ratio, 0)::DOUBLE AS plays_30d_tail_head_ratio, coalesce(low_usage_no_autorenew, 0)::DOUBLE AS low_usage_no_autorenew, coalesce(high_usage_autorenew, 0)::DOUBLE AS high_usage_autorenew, coalesce(recent_activity_recent_txn, 0)::DOUBLE AS recent_activity_recent_txn, coalesce(low_usage_no_recent_txn, 0)::DOUBLE AS low_usage_no_recent_txn FROM flg),
m AS (
SELECT 'txn_count' AS feature, round(avg(txn_count) FILTER (WHERE is_churn = 0), 3) AS m0, round(avg(txn_count) FILTER (WHERE is_churn = 1), 3) AS m1 FROM v2
UNION ALL
SELECT 'has_txn_history' AS feature, round(avg(has_txn_history) FILTER (WHERE is_churn = 0), 3) AS m0, round(avg(has_txn_history) FILTER (WHERE is_churn = 1), 3) AS m1 FROM v2
UNION ALL
SELECT 'auto_renew_last' AS feature, round(avg(auto_renew_last) FILTER (WHERE is_churn = 0), 3) AS m0, round(avg(auto_renew_last) FILTER (WHERE is_churn = 1), 3) AS m1 FROM v2
UNION ALL
SELECT 'payment_plan_days_last' AS feature, round(avg(payment_plan_days_last) FILTER (WHERE is_churn = 0), 3) AS m0, round(avg(payment_plan_days_last) FILTER (WHERE is_churn = 1), 3) AS m1 FROM v2
UNION ALL
SELECT 'plan_list_price_last' AS feature, round(avg(plan_list_price_last) FILTER (WHERE is_churn = 0), 3) AS m0, round(avg(plan_list_price_last) FILTER (WHERE is_churn = 1), 3) AS m1 FROM v2
UNION ALL
SELECT 'actual_amount_paid_last' AS feature, round(avg(actual_amount_paid_last) FILTER (WHERE is_churn = 0), 3) AS m0, round(avg(actual_amount_paid_last) FILTER (WHERE is_churn = 1), 3) AS m1 FROM v2
UNION ALL
SELECT 'cancel_count' AS feature, round(avg(cancel_count) FILTER (WHERE is_churn = 0), 3) AS m0, round(avg(cancel_count) FILTER (WHERE is_churn = 1), 3) AS m1 FROM v2
UNION ALL
SELECT 'has_cancelled' AS feature, round(avg(has_cancelled) FILTER (WHERE is_churn = 0), 3) AS m0, round(avg(has_cancelled) FILTER (WHERE is_churn = 1), 3) AS m1 FROM v2
UNION ALL
SELECT 'days_since_registration' AS feature, round(avg(days_since_registration) FILTER (WHERE is_churn = 0), 3) AS m0, round(avg(days_since_registration) FILTER (WHERE is_churn = 1), 3) AS m1 FROM v2
UNION ALL
SELECT 'days_since_last_txn' AS feature, round(avg(days_since_last_txn) FILTER (WHERE is_churn = 0), 3) AS m0, round(avg(days_since_last_txn) FILTER (WHERE is_churn = 1), 3) AS m1 FROM v2
UNION ALL
SELECT 'has_recent_txn' AS feature, round(avg(has_recent_txn) FILTER (WHERE is_churn = 0), 3) AS m0, round(avg(has_recent_txn) FILTER (WHERE is_churn = 1), 3) AS m1 FROM v2
UNION ALL
SELECT 'txn_per_day' AS feature, round(avg(txn_per_day) FILTER (WHERE is_churn = 0), 3) AS m0, round(avg(txn_per_day) FILTER (WHERE is_churn = 1), 3) AS m1 FROM v2
UNION ALL
SELECT 'avg_payment' AS feature, round(avg(avg_payment) FILTER (WHERE is_churn = 0), 3) AS m0, round(avg(avg_payment) FILTER (WHERE is_churn = 1), 3) AS m1 FROM v2
UNION ALL
SELECT 'price_discount' AS feature, round(avg(price_discount) FILTER (WHERE is_churn = 0), 3) AS m0, round(avg(price_discount) FILTER (WHERE is_churn = 1), 3) AS m1 FROM v2
UNION ALL
SELECT 'plan_consistency' AS feature, round(avg(plan_consistency) FILTER (WHERE is_churn = 0), 3) AS m0, round(avg(plan_consistency) FILTER (WHERE is_churn = 1), 3) AS m1 FROM v2
UNION ALL
SELECT 'total_secs_sum' AS feature, round(avg(total_secs_sum) FILTER (WHERE is_churn = 0), 3) AS m0, round(avg(total_secs_sum) FILTER (WHERE is_churn = 1), 3) AS m1 FROM v2
UNION ALL
SELECT 'total_secs_mean' AS feature, round(avg(total_secs_mean) FILTER (WHERE is_churn = 0), 3) AS m0, round(avg(total_secs_mean) FILTER (WHERE is_churn = 1), 3) AS m1 FROM v2
UNION ALL
SELECT 'active_days' AS feature, round(avg(active_days) FILTER (WHERE is_churn = 0), 3) AS m0, round(avg(active_days) FILTER (WHERE is_churn = 1), 3) AS m1 FROM v2
UNION ALL
SELECT 'num_100_sum' AS feature, round(avg(num_100_sum) FILTER (WHERE is_churn = 0), 3) AS m0, round(avg(num_100_sum) FILTER (WHERE is_churn = 1), 3) AS m1 FROM v2
UNION ALL
SELECT 'num_unq_sum' AS feature, round(avg(num_unq_sum) FILTER (WHERE is_churn = 0), 3) AS m0, round(avg(num_unq_sum) FILTER (WHERE is_churn = 1), 3) AS m1 FROM v2
UNION ALL
SELECT 'num_unq_mean' AS feature, round(avg(num_unq_mean) FILTER (WHERE is_churn = 0), 3) AS m0, round(avg(num_unq_mean) FILTER (WHERE is_churn = 1), 3) AS m1 FROM v2
UNION ALL
SELECT 'days_since_last_log' AS feature, round(avg(days_since_last_log) FILTER (WHERE is_churn = 0), 3) AS m0, round(avg(days_since_last_log) FILTER (WHERE is_churn = 1), 3) AS m1 FROM v2
UNION ALL
SELECT 'has_recent_activity' AS feature, round(avg(has_recent_activity) FILTER (WHERE is_churn = 0), 3) AS m0, round(avg(has_recent_activity) FILTER (WHERE is_churn = 1), 3) AS m1 FROM v2
UNION ALL
SELECT 'peak_day_secs' AS feature, round(avg(peak_day_secs) FILTER (WHERE is_churn = 0), 3) AS m0, round(avg(peak_day_secs) FILTER (WHERE is_churn = 1), 3) AS m1 FROM v2
UNION ALL
SELECT 'activity_cv' AS feature, round(avg(activity_cv) FILTER (WHERE is_churn = 0), 3) AS m0, round(avg(activity_cv) FILTER (WHERE is_churn = 1), 3) AS m1 FROM v2
UNION ALL
SELECT 'completion_ratio' AS feature, round(avg(completion_ratio) FILTER (WHERE is_churn = 0), 3) AS m0, round(avg(completion_ratio) FILTER (WHERE is_churn = 1), 3) AS m1 FROM v2
UNION ALL
SELECT 'avg_secs_per_active_day' AS feature, round(avg(avg_secs_per_active_day) FILTER (WHERE is_churn = 0), 3) AS m0, round(avg(avg_secs_per_active_day) FILTER (WHERE is_churn = 1), 3) AS m1 FROM v2
UNION ALL
SELECT 'std_usage' AS feature, round(avg(std_usage) FILTER (WHERE is_churn = 0), 3) AS m0, round(avg(std_usage) FILTER (WHERE is_churn = 1), 3) AS m1 FROM v2
UNION ALL
SELECT 'secs_first_10d' AS feature, round(avg(secs_first_10d) FILTER (WHERE is_churn = 0), 3) AS m0, round(avg(secs_first_10d) FILTER (WHERE is_churn = 1), 3) AS m1 FROM v2
UNION ALL
SELECT 'secs_last_10d' AS feature, round(avg(secs_last_10d) FILTER (WHERE is_churn = 0), 3) AS m0, round(avg(secs_last_10d) FILTER (WHERE is_churn = 1), 3) AS m1 FROM v2
UNION ALL
SELECT 'secs_10d_tail_head_ratio' AS feature, round(avg(secs_10d_tail_head_ratio) FILTER (WHERE is_churn = 0), 3) AS m0, round(avg(secs_10d_tail_head_ratio) FILTER (WHERE is_churn = 1), 3) AS m1 FROM v2
UNION ALL
SELECT 'plays_first_10d' AS feature, round(avg(plays_first_10d) FILTER (WHERE is_churn = 0), 3) AS m0, round(avg(plays_first_10d) FILTER (WHERE is_churn = 1), 3) AS m1 FROM v2
UNION ALL
SELECT 'plays_last_10d' AS feature, round(avg(plays_last_10d) FILTER (WHERE is_churn = 0), 3) AS m0, round(avg(plays_last_10d) FILTER (WHERE is_churn = 1), 3) AS m1 FROM v2
UNION ALL
SELECT 'plays_10d_tail_head_ratio' AS feature, round(avg(plays_10d_tail_head_ratio) FILTER (WHERE is_churn = 0), 3) AS m0, round(avg(plays_10d_tail_head_ratio) FILTER (WHERE is_churn = 1), 3) AS m1 FROM v2
UNION ALL
SELECT 'secs_first_30d' AS feature, round(avg(secs_first_30d) FILTER (WHERE is_churn = 0), 3) AS m0, round(avg(secs_first_30d) FILTER (WHERE is_churn = 1), 3) AS m1 FROM v2
UNION ALL
SELECT 'secs_last_30d' AS feature, round(avg(secs_last_30d) FILTER (WHERE is_churn = 0), 3) AS m0, round(avg(secs_last_30d) FILTER (WHERE is_churn = 1), 3) AS m1 FROM v2
UNION ALL
SELECT 'secs_30d_tail_head_ratio' AS feature, round(avg(secs_30d_tail_head_ratio) FILTER (WHERE is_churn = 0), 3) AS m0, round(avg(secs_30d_tail_head_ratio) FILTER (WHERE is_churn = 1), 3) AS m1 FROM v2
UNION ALL
SELECT 'plays_first_30d' AS feature, round(avg(plays_first_30d) FILTER (WHERE is_churn = 0), 3) AS m0, round(avg(plays_first_30d) FILTER (WHERE is_churn = 1), 3) AS m1 FROM v2
UNION ALL
SELECT 'plays_last_30d' AS feature, round(avg(plays_last_30d) FILTER (WHERE is_churn = 0), 3) AS m0, round(avg(plays_last_30d) FILTER (WHERE is_churn = 1), 3) AS m1 FROM v2
UNION ALL
SELECT 'plays_30d_tail_head_ratio' AS feature, round(avg(plays_30d_tail_head_ratio) FILTER (WHERE is_churn = 0), 3) AS m0, round(avg(plays_30d_tail_head_ratio) FILTER (WHERE is_churn = 1), 3) AS m1 FROM v2
UNION ALL
SELECT 'low_usage_no_autorenew' AS feature, round(avg(low_usage_no_autorenew) FILTER (WHERE is_churn = 0), 3) AS m0, round(avg(low_usage_no_autorenew) FILTER (WHERE is_churn = 1), 3) AS m1 FROM v2
UNION ALL
SELECT 'high_usage_autorenew' AS feature, round(avg(high_usage_autorenew) FILTER (WHERE is_churn = 0), 3) AS m0, round(avg(high_usage_autorenew) FILTER (WHERE is_churn = 1), 3) AS m1 FROM v2
UNION ALL
SELECT 'recent_activity_recent_txn' AS feature, round(avg(recent_activity_recent_txn) FILTER (WHERE is_churn = 0), 3) AS m0, round(avg(recent_activity_recent_txn) FILTER (WHERE is_churn = 1), 3) AS m1 FROM v2
UNION ALL
SELECT 'low_usage_no_recent_txn' AS feature, round(avg(low_usage_no_recent_txn) FILTER (WHERE is_churn = 0), 3) AS m0, round(avg(low_usage_no_recent_txn) FILTER (WHERE is_churn = 1), 3) AS m1 FROM v2
)
SELECT feature, m0 AS mean_non_churn, m1 AS mean_churn, round(m1 / (m0 + 0.000001), 2) AS ratio FROM m
