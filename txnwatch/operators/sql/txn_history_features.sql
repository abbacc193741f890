-- Each transaction with its account's earlier ones: gap, counts and totals of 24 hours and 30 days, new payee or city.
WITH t AS (SELECT DISTINCT txn_id, account_id, txn_date, amount, merchant, city, lower(strip_accents(city)) AS place FROM bank_txns)
SELECT txn_id, account_id,
       date_diff('microsecond', lag(txn_date) OVER w, txn_date) // 1000000 AS secs_since_prev,
       count(*) OVER d - count(*) OVER later AS count_24h,
       (sum(amount) OVER d - sum(amount) OVER later)::DECIMAL(25,2) AS amount_24h,
       count(*) OVER m - count(*) OVER later AS count_30d,
       (sum(amount) OVER m - sum(amount) OVER later)::DECIMAL(25,2) AS amount_30d,
       CASE WHEN merchant IS NOT NULL THEN row_number() OVER (PARTITION BY account_id, merchant ORDER BY txn_date, txn_id) = 1 END AS new_merchant,
       CASE WHEN city IS NOT NULL THEN row_number() OVER (PARTITION BY account_id, place ORDER BY txn_date, txn_id) = 1 END AS new_city
FROM t
WINDOW w AS (PARTITION BY account_id ORDER BY txn_date, txn_id),
       d AS (PARTITION BY account_id ORDER BY txn_date RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND CURRENT ROW),
       m AS (PARTITION BY account_id ORDER BY txn_date RANGE BETWEEN INTERVAL 720 HOUR PRECEDING AND CURRENT ROW),
       later AS (PARTITION BY account_id, txn_date ORDER BY txn_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
