-- Feed lines that cannot load, with the first failing reason.
WITH r AS (
  SELECT l.batch_id, l.line_no, l.src_ref, l.amount AS raw_amount,
    CASE WHEN l.account_id IS NULL THEN 'missing_account'
         WHEN l.txn_date IS NULL THEN 'missing_txn_date'
         WHEN l.txn_type IS NULL THEN 'missing_txn_type'
         WHEN NOT coalesce(regexp_full_match(trim(l.amount), '[0-9]{1,13}(\.[0-9]{1,2})?'), false) THEN 'bad_amount'
         WHEN NOT (coalesce(length(l.txn_type) <= 50, true) AND coalesce(length(l.merchant) <= 150, true)
                   AND coalesce(length(l.city) <= 100, true)) THEN 'too_long'
         WHEN NOT EXISTS (SELECT 1 FROM bank_accounts a WHERE a.account_id = l.account_id) THEN 'unknown_account'
    END AS reason
  FROM txn_landing l)
SELECT batch_id, line_no, src_ref, reason, raw_amount FROM r WHERE reason IS NOT NULL
