-- Per merchant, accounts with a flagged transaction elsewhere within 30 days after a visit.
WITH v AS (SELECT DISTINCT merchant, account_id, txn_date FROM bank_txns WHERE merchant IS NOT NULL),
f AS (SELECT DISTINCT merchant, account_id, txn_date FROM bank_txns WHERE is_flagged = 1),
hit AS (SELECT DISTINCT v.merchant, v.account_id
        FROM v JOIN f ON f.account_id = v.account_id AND f.txn_date > v.txn_date
                     AND f.txn_date <= v.txn_date + INTERVAL 720 HOUR AND f.merchant IS DISTINCT FROM v.merchant)
SELECT v.merchant, count(DISTINCT v.account_id) AS accounts, count(DISTINCT hit.account_id) AS later_flagged_accounts,
       count(DISTINCT hit.account_id) / count(DISTINCT v.account_id) AS later_flagged_share
FROM v LEFT JOIN hit USING (merchant, account_id) GROUP BY v.merchant
