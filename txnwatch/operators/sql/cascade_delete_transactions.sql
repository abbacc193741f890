-- Keys removed when transactions with id % 10 = 0 are deleted with their alerts.
SELECT DISTINCT 'bank_txns' AS table_name, txn_id AS row_id FROM bank_txns WHERE txn_id % 10 = 0
UNION ALL
SELECT DISTINCT 'fraud_alerts', alert_id FROM fraud_alerts WHERE txn_id % 10 = 0
