-- Stored row counts and the flagged share of transaction rows.
WITH c AS (SELECT count(*) AS n, count(*) FILTER (WHERE is_flagged = 1) AS f FROM bank_txns)
SELECT 'accounts' AS metric, (SELECT count(*) FROM bank_accounts)::BIGINT AS row_count, NULL::DECIMAL(4,1) AS pct
UNION ALL SELECT 'transactions', n::BIGINT, NULL FROM c
UNION ALL SELECT 'alerts', (SELECT count(*) FROM fraud_alerts)::BIGINT, NULL
UNION ALL SELECT 'flagged', f::BIGINT, CASE WHEN n > 0 THEN (CAST((2000 * f + n) // (2 * n) AS DECIMAL(18,0)) * 0.1)::DECIMAL(4,1) END FROM c
