-- Membership spells per payer: a new one starts more than 30 days after the latest expiry so far.
WITH p AS (
  SELECT msno, txn_seq,
         CASE WHEN regexp_full_match(transaction_date, '[0-9]{8}') THEN try_strptime(transaction_date, '%Y%m%d')::DATE END AS d,
         CASE WHEN regexp_full_match(membership_expire_date, '[0-9]{8}') THEN try_strptime(membership_expire_date, '%Y%m%d')::DATE END AS e
  FROM payment_events WHERE is_cancel IS NULL OR is_cancel <> 1),
v AS (SELECT * FROM p WHERE e >= d),
g AS (SELECT *, max(e) OVER (PARTITION BY msno ORDER BY d, txn_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM v),
n AS (SELECT *, sum(CASE WHEN before IS NULL OR d > before + 30 THEN 1 ELSE 0 END) OVER (PARTITION BY msno ORDER BY d, txn_seq ROWS UNBOUNDED PRECEDING) AS spell_no FROM g),
s AS (SELECT msno, spell_no, min(d) AS spell_start, max(e) AS spell_end, count(*) AS payments FROM n GROUP BY msno, spell_no)
SELECT msno, spell_no, spell_start, spell_end, payments,
       CASE WHEN spell_end + 30 <= (SELECT max(d) FROM v) THEN 1 ELSE 0 END AS churned,
       lead(spell_start) OVER (PARTITION BY msno ORDER BY spell_no) AS returned_on
FROM s
