WITH key_then AS (
    SELECT l.account_type, l.seq, l.accountId, bank_acc_id, transaction_time, amount, instrument_key
    FROM ledger l ASOF JOIN (
        FROM link_updates QUALIFY seq = max(seq) OVER (PARTITION BY account_type, accountId, ts)
    ) u ON u.account_type = l.account_type AND u.accountId = l.accountId AND l.ts >= u.ts
)
SELECT * EXCLUDE (instrument_key)
FROM key_then SEMI JOIN openings USING (account_type, bank_acc_id, instrument_key)
