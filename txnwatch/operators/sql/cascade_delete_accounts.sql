-- Keys removed when accounts with id % 10 = 0 are deleted with their dependants.
WITH da AS (SELECT account_id FROM bank_accounts WHERE account_id % 10 = 0),
dt AS (SELECT DISTINCT txn_id FROM bank_txns WHERE account_id IN (SELECT account_id FROM da)),
dal AS (SELECT DISTINCT alert_id FROM fraud_alerts WHERE txn_id IN (SELECT txn_id FROM dt))
SELECT 'bank_accounts' AS table_name, account_id AS row_id FROM da
UNION ALL SELECT 'bank_txns', txn_id FROM dt
UNION ALL SELECT 'fraud_alerts', alert_id FROM dal
