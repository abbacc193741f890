-- Valid feed lines cast to the transaction types.
SELECT batch_id, line_no, src_ref, account_id, date_trunc('second', txn_date) AS txn_date,
       CAST(trim(amount) AS DECIMAL(15,2)) AS amount, txn_type, merchant, city, 0 AS is_flagged
FROM txn_landing WHERE account_id IS NOT NULL AND txn_date IS NOT NULL AND txn_type IS NOT NULL
  AND regexp_full_match(trim(amount), '[0-9]{1,13}(\.[0-9]{1,2})?')
  AND coalesce(length(txn_type) <= 50, true) AND coalesce(length(merchant) <= 150, true) AND coalesce(length(city) <= 100, true)
