-- Violations of the declared constraints, one row per check.
SELECT 'bank_accounts' AS table_name, 'not_null' AS check_name, 'account_id' AS column_name, count(*) FILTER (WHERE account_id IS NULL)::BIGINT AS violations FROM bank_accounts
UNION ALL
SELECT 'bank_accounts' AS table_name, 'not_null' AS check_name, 'customer_name' AS column_name, count(*) FILTER (WHERE customer_name IS NULL)::BIGINT AS violations FROM bank_accounts
UNION ALL
SELECT 'bank_accounts' AS table_name, 'not_null' AS check_name, 'account_type' AS column_name, count(*) FILTER (WHERE account_type IS NULL)::BIGINT AS violations FROM bank_accounts
UNION ALL
SELECT 'bank_accounts' AS table_name, 'not_null' AS check_name, 'branch' AS column_name, count(*) FILTER (WHERE branch IS NULL)::BIGINT AS violations FROM bank_accounts
UNION ALL
SELECT 'bank_accounts' AS table_name, 'not_null' AS check_name, 'city' AS column_name, count(*) FILTER (WHERE city IS NULL)::BIGINT AS violations FROM bank_accounts
UNION ALL
SELECT 'bank_accounts' AS table_name, 'not_null' AS check_name, 'opened_date' AS column_name, count(*) FILTER (WHERE opened_date IS NULL)::BIGINT AS violations FROM bank_accounts
UNION ALL
SELECT 'bank_accounts' AS table_name, 'not_null' AS check_name, 'balance' AS column_name, count(*) FILTER (WHERE balance IS NULL)::BIGINT AS violations FROM bank_accounts
UNION ALL
SELECT 'bank_txns' AS table_name, 'not_null' AS check_name, 'txn_id' AS column_name, count(*) FILTER (WHERE txn_id IS NULL)::BIGINT AS violations FROM bank_txns
UNION ALL
SELECT 'bank_txns' AS table_name, 'not_null' AS check_name, 'account_id' AS column_name, count(*) FILTER (WHERE account_id IS NULL)::BIGINT AS violations FROM bank_txns
UNION ALL
SELECT 'bank_txns' AS table_name, 'not_null' AS check_name, 'txn_date' AS column_name, count(*) FILTER (WHERE txn_date IS NULL)::BIGINT AS violations FROM bank_txns
UNION ALL
SELECT 'bank_txns' AS table_name, 'not_null' AS check_name, 'amount' AS column_name, count(*) FILTER (WHERE amount IS NULL)::BIGINT AS violations FROM bank_txns
UNION ALL
SELECT 'bank_txns' AS table_name, 'not_null' AS check_name, 'txn_type' AS column_name, count(*) FILTER (WHERE txn_type IS NULL)::BIGINT AS violations FROM bank_txns
UNION ALL
SELECT 'bank_txns' AS table_name, 'not_null' AS check_name, 'city' AS column_name, count(*) FILTER (WHERE city IS NULL)::BIGINT AS violations FROM bank_txns
UNION ALL
SELECT 'fraud_alerts' AS table_name, 'not_null' AS check_name, 'alert_id' AS column_name, count(*) FILTER (WHERE alert_id IS NULL)::BIGINT AS violations FROM fraud_alerts
UNION ALL
SELECT 'fraud_alerts' AS table_name, 'not_null' AS check_name, 'txn_id' AS column_name, count(*) FILTER (WHERE txn_id IS NULL)::BIGINT AS violations FROM fraud_alerts
UNION ALL
SELECT 'fraud_alerts' AS table_name, 'not_null' AS check_name, 'rule_triggered' AS column_name, count(*) FILTER (WHERE rule_triggered IS NULL)::BIGINT AS violations FROM fraud_alerts
UNION ALL
SELECT 'fraud_alerts' AS table_name, 'not_null' AS check_name, 'flagged_at' AS column_name, count(*) FILTER (WHERE flagged_at IS NULL)::BIGINT AS violations FROM fraud_alerts
UNION ALL
SELECT 'bank_accounts', 'max_length', 'customer_name', count(*) FILTER (WHERE length(customer_name) > 100)::BIGINT FROM bank_accounts
UNION ALL
SELECT 'bank_accounts', 'max_length', 'account_type', count(*) FILTER (WHERE length(account_type) > 50)::BIGINT FROM bank_accounts
UNION ALL
SELECT 'bank_accounts', 'max_length', 'branch', count(*) FILTER (WHERE length(branch) > 100)::BIGINT FROM bank_accounts
UNION ALL
SELECT 'bank_accounts', 'max_length', 'city', count(*) FILTER (WHERE length(city) > 100)::BIGINT FROM bank_accounts
UNION ALL
SELECT 'bank_txns', 'max_length', 'txn_type', count(*) FILTER (WHERE length(txn_type) > 50)::BIGINT FROM bank_txns
UNION ALL
SELECT 'bank_txns', 'max_length', 'merchant', count(*) FILTER (WHERE length(merchant) > 150)::BIGINT FROM bank_txns
UNION ALL
SELECT 'bank_txns', 'max_length', 'city', count(*) FILTER (WHERE length(city) > 100)::BIGINT FROM bank_txns
UNION ALL
SELECT 'fraud_alerts', 'max_length', 'rule_triggered', count(*) FILTER (WHERE length(rule_triggered) > 255)::BIGINT FROM fraud_alerts
UNION ALL
SELECT 'bank_accounts', 'primary_key', 'account_id', count(*)::BIGINT FROM (SELECT account_id FROM bank_accounts WHERE account_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'bank_txns', 'primary_key', 'txn_id', count(*)::BIGINT FROM (SELECT txn_id FROM bank_txns WHERE txn_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'fraud_alerts', 'primary_key', 'alert_id', count(*)::BIGINT FROM (SELECT alert_id FROM fraud_alerts WHERE alert_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'bank_txns', 'foreign_key', 'account_id', count(*)::BIGINT FROM bank_txns t WHERE account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM bank_accounts a WHERE a.account_id = t.account_id)
UNION ALL
SELECT 'fraud_alerts', 'foreign_key', 'txn_id', count(*)::BIGINT FROM fraud_alerts f WHERE txn_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM bank_txns t WHERE t.txn_id = f.txn_id)
