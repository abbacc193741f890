-- Alerts raised outside 1 to 300 seconds after their transaction.
WITH t AS (SELECT DISTINCT txn_id, txn_date FROM bank_txns),
j AS (SELECT f.alert_id, f.txn_id,
             ((epoch_us(f.flagged_at) - epoch_us(date_trunc('second', t.txn_date))) // 1000000)::BIGINT AS delay_seconds
      FROM fraud_alerts f JOIN t USING (txn_id))
SELECT * FROM j WHERE delay_seconds < 1 OR delay_seconds > 300
