WITH stated AS (
    SELECT account_type, bank_acc_id, first(value ORDER BY ts, seq) AS opening
    FROM instrument_writes WHERE op = 'c' AND value IS NOT NULL GROUP BY ALL
),
booked AS (
    SELECT *, value - coalesce(previous_value, opening, 0) AS step
    FROM ledger LEFT JOIN stated USING (account_type, bank_acc_id)
)
SELECT account_type, seq, accountId, bank_acc_id, transaction_time,
    if(account_type = 'credit_card', step, 0) AS card_used_diff,
    if(account_type = 'saving_account', step, 0) AS balance_diff
FROM booked
