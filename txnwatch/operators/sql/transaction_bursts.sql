-- Runs of two or more transactions, each at most 5 whole minutes after the account's previous one.
WITH t AS (SELECT DISTINCT txn_id, account_id, txn_date, amount, is_flagged FROM bank_txns),
l AS (SELECT *, lag(txn_date) OVER (PARTITION BY account_id ORDER BY txn_date, txn_id) AS prev FROM t),
r AS (SELECT *, count(*) FILTER (prev IS NULL OR date_diff('microsecond', prev, txn_date) >= 360000000)
                OVER (PARTITION BY account_id ORDER BY txn_date, txn_id) AS run
      FROM l)
SELECT account_id, min(txn_date) AS started_at, max(txn_date) AS ended_at, count(*) AS txn_count,
       count(*) FILTER (is_flagged = 1) AS flagged_count, sum(amount)::DECIMAL(25,2) AS total_amount
FROM r GROUP BY account_id, run HAVING count(*) > 1
