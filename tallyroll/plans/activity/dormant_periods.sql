WITH activities AS (
    SELECT account_type, bank_acc_id, ts, lead(ts) OVER own AS woke_ts,
        lead(amount) OVER own AS woke_amount, if(account_type = 'credit_card',
            (SELECT max(ts) FROM cards), (SELECT max(ts) FROM savings)) AS log_end
    FROM transactions WHERE amount <> 0
    WINDOW own AS (PARTITION BY account_type, bank_acc_id ORDER BY ts, seq)
)
SELECT account_type, bank_acc_id, ts AS silent_from,
    (coalesce(woke_ts, log_end) - ts) // 86400000 AS idle_days, woke_ts, woke_amount
FROM activities WHERE idle_days >= 90
