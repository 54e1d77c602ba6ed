WITH first_amounts AS (
    SELECT account_type, seq, bank_acc_id, value - lag(value, 1, 0)
        OVER (PARTITION BY account_type, bank_acc_id ORDER BY ts, seq) AS old_amount
    FROM changes WHERE landed_ts < epoch_ms(DATE '2024-10-01')
),
first_run AS (
    SELECT DISTINCT account_type, seq, accountId, old_amount
    FROM first_amounts JOIN matches USING (account_type, bank_acc_id)
    WHERE landed_ts < epoch_ms(DATE '2024-10-01')
)
SELECT account_type, seq, accountId, bank_acc_id, transaction_time, amount, old_amount,
    CASE WHEN old_amount IS NULL THEN 'insert' WHEN old_amount <> amount THEN 'update' ELSE 'keep'
    END AS action
FROM ledger LEFT JOIN first_run USING (account_type, seq, accountId)
