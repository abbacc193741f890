-- Transactions with uniform times, types and home cities, without those that break a constraint.
WITH t AS (SELECT DISTINCT * FROM bank_txns),
c AS (SELECT txn_id, account_id, date_trunc('second', txn_date) AS txn_date, amount,
             CASE lower(trim(txn_type, ' ')) WHEN 'withdrawal' THEN 'Withdrawal' WHEN 'deposit' THEN 'Deposit' WHEN 'transfer' THEN 'Transfer'
                  WHEN 'pos purchase' THEN 'POS Purchase' WHEN 'online payment' THEN 'Online Payment' WHEN 'atm' THEN 'ATM' ELSE txn_type END AS txn_type,
             merchant,
             CASE WHEN t.city IS NULL OR lower(strip_accents(trim(t.city, ' '))) = lower(strip_accents(trim(a.city, ' '))) THEN a.city ELSE t.city END AS city,
             is_flagged
      FROM t JOIN bank_accounts a USING (account_id))
SELECT txn_id, account_id, txn_date::TIMESTAMP AS txn_date, amount, txn_type, merchant, city, is_flagged FROM c
WHERE city IS NOT NULL AND length(city) <= 100 AND length(txn_type) <= 50 AND (merchant IS NULL OR length(merchant) <= 150)
