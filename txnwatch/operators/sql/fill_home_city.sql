-- Each feed line's own city, else the account's home city.
SELECT l.batch_id, l.line_no, l.account_id, coalesce(l.city, a.city) AS city
FROM txn_landing l LEFT JOIN bank_accounts a ON a.account_id = l.account_id
