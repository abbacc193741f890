-- Per account: payee volume and the share of its largest merchant.
WITH t AS (SELECT DISTINCT txn_id, account_id, merchant, amount FROM bank_txns WHERE merchant IS NOT NULL),
p AS (SELECT account_id, merchant, count(*) AS n, sum(amount) AS volume FROM t GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY volume DESC, merchant) AS rk FROM p),
a AS (SELECT account_id, sum(n) AS merchant_txns, count(*) AS merchants, sum(volume) AS merchant_volume FROM p GROUP BY 1)
SELECT a.account_id, b.account_type, a.merchant_txns::BIGINT AS merchant_txns, a.merchants::BIGINT AS merchants,
       a.merchant_volume::DECIMAL(25,2) AS merchant_volume, r.merchant AS top_merchant,
       r.volume::DECIMAL(25,2) AS top_merchant_volume,
       CASE WHEN a.merchant_volume > 0 THEN
         (CAST((2 * 10000 * CAST(r.volume * 100 AS HUGEINT) + CAST(a.merchant_volume * 100 AS HUGEINT))
               // (2 * CAST(a.merchant_volume * 100 AS HUGEINT)) AS DECIMAL(18,0)) * 0.01)::DECIMAL(5,2) END AS top_share_pct
FROM a JOIN r ON r.account_id = a.account_id AND r.rk = 1 JOIN bank_accounts b ON b.account_id = a.account_id
