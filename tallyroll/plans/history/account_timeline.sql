WITH account_states AS (
    SELECT accountId, ts,
        last_value(COLUMNS(['name', 'email', 'card_id', 'savings_account_id']) IGNORE NULLS)
            OVER (PARTITION BY accountId ORDER BY ts, seq)
    FROM account_writes QUALIFY seq = max(seq) OVER (PARTITION BY accountId, ts)
),
instrument_states AS (
    SELECT account_type, bank_acc_id, ts,
        last_value(COLUMNS(['status', 'value', 'interest_rate_percent']) IGNORE NULLS)
            OVER (PARTITION BY account_type, bank_acc_id ORDER BY ts, seq)
    FROM instrument_writes QUALIFY seq = max(seq) OVER (PARTITION BY account_type, bank_acc_id, ts)
),
carriers AS (
    SELECT account_type, instrument_key, min(bank_acc_id) AS id FROM openings GROUP BY ALL
),
candidates AS (
    SELECT accountId, ts FROM account_states
    UNION
    SELECT accountId, ts FROM instrument_states JOIN owners USING (account_type, bank_acc_id)
),
holding AS (
    SELECT t.accountId, t.ts, a.ts AS account_ts, name, email, c.id AS card_feed_id,
        s.id AS savings_feed_id
    FROM candidates t ASOF JOIN account_states a ON a.accountId = t.accountId AND t.ts >= a.ts
    LEFT JOIN carriers c ON c.account_type = 'credit_card' AND c.instrument_key = card_id
    LEFT JOIN carriers s
        ON s.account_type = 'saving_account' AND s.instrument_key = savings_account_id
)
SELECT accountId, h.ts, name, email, card_feed_id, c.status AS card_status, c.value AS credit_used,
    savings_feed_id, s.value AS balance, s.interest_rate_percent
FROM holding h
ASOF LEFT JOIN (FROM instrument_states WHERE account_type = 'credit_card') c
    ON c.bank_acc_id = card_feed_id AND h.ts >= c.ts
ASOF LEFT JOIN (FROM instrument_states WHERE account_type = 'saving_account') s
    ON s.bank_acc_id = savings_feed_id AND h.ts >= s.ts
WHERE h.ts IN (account_ts, c.ts, s.ts)
