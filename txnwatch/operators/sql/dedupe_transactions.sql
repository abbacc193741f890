-- One row per transaction.
SELECT DISTINCT * FROM bank_txns
