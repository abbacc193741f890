-- Alerts per exact label and how many the same-named detection rule confirms.
WITH t AS (SELECT DISTINCT * FROM bank_txns),
ta AS (SELECT t.*, a.city AS home_city FROM t JOIN bank_accounts a USING (account_id)),
st AS (SELECT account_id, count(*) AS n, avg(amount::DOUBLE) AS m, stddev_pop(amount::DOUBLE) AS sd FROM t GROUP BY account_id),
lg AS (SELECT txn_id, lag(txn_date) OVER (PARTITION BY account_id ORDER BY txn_date, txn_id) AS prev FROM t),
hits AS (
  SELECT ta.txn_id, 'High Value Single Transaction' AS rule_triggered, ta.account_id, ta.txn_date, ta.amount
  FROM ta JOIN st USING (account_id) WHERE ta.amount::DOUBLE > st.m + 3 * st.sd
  UNION ALL
  SELECT ta.txn_id, 'Rapid Successive Transactions', ta.account_id, ta.txn_date, ta.amount
  FROM ta JOIN lg USING (txn_id) WHERE lg.prev IS NOT NULL AND date_diff('microsecond', lg.prev, ta.txn_date) < 360000000
  UNION ALL
  SELECT txn_id, 'Out of State Transaction', account_id, txn_date, amount FROM ta
  WHERE city IS NOT NULL AND home_city IS NOT NULL AND lower(strip_accents(city)) <> lower(strip_accents(home_city))
  UNION ALL
  SELECT txn_id, 'Late Night Large Transfer', account_id, txn_date, amount FROM ta
  WHERE txn_type = 'Transfer' AND amount >= 100000 AND hour(txn_date) < 4
  UNION ALL
  SELECT txn_id, 'Round Amount Suspicious', account_id, txn_date, amount FROM ta WHERE amount > 0 AND amount % 1000 = 0
),
al AS (SELECT f.* FROM fraud_alerts f WHERE f.txn_id IN (SELECT txn_id FROM t))
SELECT al.rule_triggered, count(*)::BIGINT AS total_alerts,
       CASE WHEN al.rule_triggered IN ('High Value Single Transaction', 'Rapid Successive Transactions',
            'Out of State Transaction', 'Late Night Large Transfer', 'Round Amount Suspicious')
            THEN count(h.txn_id)::BIGINT END AS confirmed
FROM al LEFT JOIN hits h ON h.txn_id = al.txn_id AND h.rule_triggered = al.rule_triggered
GROUP BY al.rule_triggered
