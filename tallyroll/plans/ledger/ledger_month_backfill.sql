WITH first_amounts AS (
    SELECT account_type, seq, bank_acc_id, month, ts AS transaction_time, value - lag(value, 1, 0)
        OVER (PARTITION BY account_type, bank_acc_id ORDER BY ts, seq) AS amount
    FROM changes WHERE landed_ts < epoch_ms(DATE '2024-07-01')
)
SELECT DISTINCT account_type, seq, accountId, bank_acc_id, month, transaction_time, amount
FROM first_amounts JOIN matches USING (account_type, bank_acc_id)
WHERE landed_ts < epoch_ms(DATE '2024-07-01') AND month <> '2024-06'
UNION ALL
SELECT account_type, seq, accountId, bank_acc_id, month, transaction_time, amount
FROM ledger WHERE month = '2024-06'
