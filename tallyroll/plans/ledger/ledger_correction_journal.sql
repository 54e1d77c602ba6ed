WITH runs AS (
    SELECT strftime(epoch_ms(landed_ts), '%Y-%m') AS run_month, max(landed_ts) AS horizon
    FROM log_rows GROUP BY ALL
),
run_owners AS (
    SELECT DISTINCT run_month, account_type, bank_acc_id, accountId
    FROM runs JOIN matches ON landed_ts <= horizon
),
run_amounts AS (
    SELECT run_month, account_type, bank_acc_id, seq, ts, value - lag(value, 1, 0)
        OVER (PARTITION BY run_month, account_type, bank_acc_id ORDER BY ts, seq) AS amount
    FROM runs JOIN changes ON landed_ts <= horizon
),
compared AS (
    SELECT *, lag(amount) OVER (PARTITION BY account_type, seq, accountId ORDER BY run_month) AS old
    FROM run_amounts JOIN run_owners USING (run_month, account_type, bank_acc_id)
)
SELECT run_month, account_type, seq, accountId, bank_acc_id, ts AS transaction_time,
    if(old IS NULL, 'original', 'correction') AS entry, amount - coalesce(old, 0) AS posted
FROM compared WHERE amount IS DISTINCT FROM old
