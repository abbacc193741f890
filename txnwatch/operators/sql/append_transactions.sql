-- The transactions export with its calendar month, copies kept.
SELECT *, CAST(date_trunc('month', txn_date) AS DATE) AS txn_month FROM bank_txns
