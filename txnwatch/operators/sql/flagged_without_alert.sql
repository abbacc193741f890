-- Flagged transactions with no alert.
SELECT DISTINCT txn_id, account_id, txn_date, amount FROM bank_txns t
WHERE is_flagged = 1 AND NOT EXISTS (SELECT 1 FROM fraud_alerts f WHERE f.txn_id = t.txn_id)
