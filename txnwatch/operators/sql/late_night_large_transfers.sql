-- Transfers of at least 100,000.00 between midnight and 4 a.m.
SELECT DISTINCT * FROM bank_txns
WHERE txn_type = 'Transfer' AND amount >= 100000 AND hour(txn_date) >= 0 AND hour(txn_date) < 4
