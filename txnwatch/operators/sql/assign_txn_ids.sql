-- Consecutive new ids after the largest txn_id, in (batch_id, line_no) order.
SELECT batch_id, line_no,
       ((SELECT coalesce(max(txn_id), 0) FROM bank_txns) + row_number() OVER (ORDER BY batch_id, line_no))::BIGINT AS txn_id
FROM txn_landing WHERE account_id IS NOT NULL AND txn_date IS NOT NULL AND txn_type IS NOT NULL
  AND regexp_full_match(trim(amount), '[0-9]{1,13}(\.[0-9]{1,2})?')
  AND coalesce(length(txn_type) <= 50, true) AND coalesce(length(merchant) <= 150, true) AND coalesce(length(city) <= 100, true)
