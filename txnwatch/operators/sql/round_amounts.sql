-- Positive exact multiples of 1,000.00.
SELECT DISTINCT * FROM bank_txns WHERE amount > 0 AND amount % 1000 = 0
