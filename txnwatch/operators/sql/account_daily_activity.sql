-- Per account and day: count, flagged, exact volume, first and last time.
WITH t AS (SELECT DISTINCT txn_id, account_id, txn_date, amount, is_flagged FROM bank_txns)
SELECT account_id, CAST(txn_date AS DATE) AS txn_day, count(*)::BIGINT AS txn_count,
       count(*) FILTER (WHERE is_flagged = 1)::BIGINT AS flagged_count,
       sum(amount)::DECIMAL(25,2) AS total_amount, min(txn_date) AS first_txn_at, max(txn_date) AS last_txn_at
FROM t GROUP BY 1, 2
