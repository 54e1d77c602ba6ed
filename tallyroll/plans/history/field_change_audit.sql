WITH settings AS (
    SELECT 'accounts' AS feed, seq, field, accountId AS id, ts, op, text, NULL::DOUBLE AS rate
    FROM (
        UNPIVOT account_writes ON address, card_id, email, phone_number, savings_account_id
        INTO NAME field VALUE text
    )
    UNION ALL
    SELECT 'cards', seq, 'status', bank_acc_id, ts, op, status, NULL
    FROM card_writes WHERE status IS NOT NULL
    UNION ALL
    SELECT 'savings_accounts', seq, 'interest_rate_percent', bank_acc_id, ts, op,
        interest_rate_percent::VARCHAR::DECIMAL(38, 4)::VARCHAR, interest_rate_percent
    FROM savings_writes WHERE isfinite(interest_rate_percent)
)
SELECT feed, seq, field, id, ts, lag(text) OVER own AS old_value, text AS new_value
FROM settings
WINDOW own AS (PARTITION BY feed, id, field ORDER BY ts, seq)
QUALIFY op = 'u' AND (text IS DISTINCT FROM old_value OR rate <> lag(rate) OVER own)
