-- Groups of accounts linked by flagged payments at merchants that at most 50 accounts use.
WITH RECURSIVE rare AS (SELECT merchant FROM bank_txns WHERE merchant IS NOT NULL GROUP BY merchant HAVING count(DISTINCT account_id) <= 50),
f AS (SELECT DISTINCT merchant, account_id FROM bank_txns JOIN rare USING (merchant) WHERE is_flagged = 1),
e AS (SELECT DISTINCT a.account_id AS x, b.account_id AS y FROM f a JOIN f b ON a.merchant = b.merchant AND a.account_id <> b.account_id),
r AS (SELECT x, x AS y FROM e UNION SELECT r.x, e.y FROM r JOIN e ON e.x = r.y),
g AS (SELECT x AS account_id, min(y) AS group_id, count(DISTINCT y) AS group_accounts FROM r GROUP BY x),
m AS (SELECT group_id, count(*) AS linking_merchants
      FROM (SELECT merchant, min(group_id) AS group_id FROM f JOIN g USING (account_id) GROUP BY merchant HAVING count(*) > 1) GROUP BY group_id)
SELECT account_id, group_id, group_accounts, linking_merchants FROM g JOIN m USING (group_id)
