WITH states AS (
    SELECT accountId, ts, seq,
        last_value(COLUMNS(* EXCLUDE (accountId, op, ts, seq, landed_ts)) IGNORE NULLS)
            OVER (PARTITION BY accountId ORDER BY ts, seq)
    FROM account_writes
),
altered AS (
    SELECT *, [account_id, name, address, email, phone_number, card_id, savings_account_id] AS state
    FROM states
    QUALIFY list_count(state) > 0
        AND state IS DISTINCT FROM lag(state) OVER (PARTITION BY accountId ORDER BY ts, seq)
)
SELECT accountId, row_number() OVER own AS version, ts AS valid_from, lead(ts) OVER own AS valid_to,
    account_id, name, address, email, phone_number, card_id, savings_account_id
FROM altered WINDOW own AS (PARTITION BY accountId ORDER BY ts, seq)
