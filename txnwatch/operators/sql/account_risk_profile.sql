-- Per account: activity, flags, alerts, rule hits and busy days.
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
act AS (SELECT account_id, count(*) AS txn_count, count(*) FILTER (WHERE is_flagged = 1) AS flagged_count FROM t GROUP BY 1),
alc AS (SELECT t.account_id, count(*) AS alert_count FROM fraud_alerts f JOIN t USING (txn_id) GROUP BY 1),
hc AS (SELECT account_id,
         count(*) FILTER (WHERE rule_triggered = 'High Value Single Transaction') AS outlier_hits,
         count(*) FILTER (WHERE rule_triggered = 'Rapid Successive Transactions') AS rapid_hits,
         count(*) FILTER (WHERE rule_triggered = 'Out of State Transaction') AS city_hits,
         count(*) FILTER (WHERE rule_triggered = 'Late Night Large Transfer') AS late_night_hits,
         count(*) FILTER (WHERE rule_triggered = 'Round Amount Suspicious') AS round_hits
       FROM hits GROUP BY 1),
bd AS (SELECT account_id, count(*) AS busy_days FROM
        (SELECT account_id, CAST(txn_date AS DATE) d FROM t GROUP BY 1, 2 HAVING count(*) > 10) GROUP BY 1)
SELECT a.account_id, a.account_type,
       coalesce(txn_count, 0)::BIGINT AS txn_count, coalesce(flagged_count, 0)::BIGINT AS flagged_count,
       coalesce(alert_count, 0)::BIGINT AS alert_count, coalesce(outlier_hits, 0)::BIGINT AS outlier_hits,
       coalesce(rapid_hits, 0)::BIGINT AS rapid_hits, coalesce(city_hits, 0)::BIGINT AS city_hits,
       coalesce(late_night_hits, 0)::BIGINT AS late_night_hits, coalesce(round_hits, 0)::BIGINT AS round_hits,
       coalesce(busy_days, 0)::BIGINT AS busy_days
FROM bank_accounts a LEFT JOIN act USING (account_id) LEFT JOIN alc USING (account_id)
     LEFT JOIN hc USING (account_id) LEFT JOIN bd USING (account_id)
