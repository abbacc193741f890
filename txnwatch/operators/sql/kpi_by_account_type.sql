-- Headline figures for all accounts (NULL type) and every stored type.
WITH t AS (SELECT DISTINCT txn_id, account_id, amount, is_flagged FROM bank_txns),
j AS (SELECT a.account_type, t.amount, t.is_flagged FROM t JOIN bank_accounts a USING (account_id)),
types AS (SELECT DISTINCT account_type FROM bank_accounts)
SELECT NULL::VARCHAR AS account_type, count(*)::BIGINT AS total_txns,
       (CAST((2 * CAST(sum(amount) * 100 AS HUGEINT) + 1000000) // 2000000 AS DECIMAL(18,0)) * 0.01)::DECIMAL(20,2) AS vol_m,
       sum(is_flagged)::BIGINT AS flagged,
       CASE WHEN count(*) > 0 THEN (CAST((20000 * sum(is_flagged) + count(*)) // (2 * count(*)) AS DECIMAL(18,0)) * 0.01)::DECIMAL(7,2) END AS flag_pct,
       (SELECT count(*) FROM fraud_alerts)::BIGINT AS total_alerts FROM j
UNION ALL
SELECT ty.account_type, count(j.account_type)::BIGINT AS total_txns,
       (CAST((2 * CAST(sum(j.amount) * 100 AS HUGEINT) + 1000000) // 2000000 AS DECIMAL(18,0)) * 0.01)::DECIMAL(20,2) AS vol_m,
       sum(j.is_flagged)::BIGINT AS flagged,
       CASE WHEN count(j.account_type) > 0 THEN (CAST((20000 * sum(j.is_flagged) + count(j.account_type)) // (2 * count(j.account_type)) AS DECIMAL(18,0)) * 0.01)::DECIMAL(7,2) END AS flag_pct,
       (SELECT count(*) FROM fraud_alerts)::BIGINT AS total_alerts
FROM types ty LEFT JOIN j ON j.account_type = ty.account_type
GROUP BY ty.account_type
