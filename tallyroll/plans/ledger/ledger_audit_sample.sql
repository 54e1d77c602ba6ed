WITH laid_out AS (
    SELECT account_type, seq, bank_acc_id, ts, amount,
        (sum(abs(amount)) OVER (ORDER BY ts, account_type, seq))::BIGINT AS cumulative
    FROM transactions
)
SELECT *, cumulative // 1000000 - (cumulative - abs(amount)) // 1000000 AS hits
FROM laid_out WHERE hits > 0
