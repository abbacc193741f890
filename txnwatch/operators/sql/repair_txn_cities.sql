-- Missing transaction cities filled from the home city.
WITH t AS (SELECT DISTINCT txn_id, account_id, city FROM bank_txns)
SELECT t.txn_id, t.account_id, coalesce(t.city, a.city) AS city FROM t LEFT JOIN bank_accounts a ON a.account_id = t.account_id
