WITH states AS (
    SELECT account_type, bank_acc_id, ts, seq,
        last_value(COLUMNS(* EXCLUDE (account_type, bank_acc_id, ts, seq)) IGNORE NULLS)
            OVER (PARTITION BY account_type, bank_acc_id ORDER BY ts, seq)
    FROM instrument_writes
),
altered AS (
    SELECT *, [instrument_key, card_number, value::VARCHAR, monthly_limit::VARCHAR,
        interest_rate_percent::VARCHAR, status] AS state
    FROM states
    QUALIFY list_count(state) > 0 AND state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY account_type, bank_acc_id ORDER BY ts, seq)
)
SELECT account_type, bank_acc_id, row_number() OVER own AS version, ts AS valid_from,
    lead(ts) OVER own AS valid_to,
    instrument_key, card_number, value, monthly_limit, interest_rate_percent, status
FROM altered WINDOW own AS (PARTITION BY account_type, bank_acc_id ORDER BY ts, seq)
