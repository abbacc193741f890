-- Clean and flagged counts with half-up shares.
WITH t AS (SELECT DISTINCT txn_id, is_flagged FROM bank_txns),
g AS (SELECT CASE WHEN is_flagged = 1 THEN 'flagged' ELSE 'clean' END AS status, count(*) AS total FROM t GROUP BY 1)
SELECT status, total::BIGINT AS total, CASE WHEN (SELECT sum(total) FROM g) > 0 THEN (CAST((20000 * total + (SELECT sum(total) FROM g)) // (2 * (SELECT sum(total) FROM g)) AS DECIMAL(18,0)) * 0.01)::DECIMAL(5,2) END AS share_pct FROM g
