-- The trailing daily trend overall (NULL type) and per account type.
WITH t AS (SELECT DISTINCT txn_id, account_id, txn_date, is_flagged FROM bank_txns WHERE txn_date >= TIMESTAMP '2024-10-01 00:00:00')
SELECT NULL::VARCHAR AS account_type, CAST(txn_date AS DATE) AS day, count(*)::BIGINT AS total, sum(is_flagged)::BIGINT AS flagged
FROM t GROUP BY 2
UNION ALL
SELECT a.account_type, CAST(t.txn_date AS DATE) AS day, count(*)::BIGINT, sum(t.is_flagged)::BIGINT
FROM t JOIN bank_accounts a USING (account_id) GROUP BY 1, 2
