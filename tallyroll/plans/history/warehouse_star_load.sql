WITH account_states AS (
    SELECT accountId, ts, seq, last_value(COLUMNS('^(name|address|email|phone_number)$') IGNORE NULLS)
        OVER (PARTITION BY accountId ORDER BY ts, seq)
    FROM account_writes
),
account_versions AS (
    SELECT *, [name, address, email, phone_number] AS state FROM account_states
    QUALIFY list_count(state) > 0
        AND state IS DISTINCT FROM lag(state) OVER (PARTITION BY accountId ORDER BY ts, seq)
),
instrument_states AS (
    SELECT account_type, bank_acc_id, ts, seq,
        last_value(COLUMNS('^(status|monthly_limit|interest_rate_percent)$') IGNORE NULLS)
            OVER (PARTITION BY account_type, bank_acc_id ORDER BY ts, seq)
    FROM instrument_writes
),
instrument_versions AS (
    SELECT *, {s: status, l: monthly_limit, r: interest_rate_percent} AS state
    FROM instrument_states
    QUALIFY coalesce(status, monthly_limit::VARCHAR, interest_rate_percent::VARCHAR) IS NOT NULL
        AND state IS DISTINCT FROM lag(state)
            OVER (PARTITION BY account_type, bank_acc_id ORDER BY ts, seq)
)
SELECT account_type, seq, accountId, bank_acc_id, transaction_time, amount,
    a.version AS account_version, i.version AS instrument_version,
    a.state[1] AS name, a.state[2] AS address,
    i.state.s AS status, i.state.l AS monthly_limit, i.state.r AS interest_rate_percent
FROM ledger f,
    (SELECT count(*) AS version, last(state ORDER BY v.ts, v.seq) AS state FROM account_versions v
        WHERE v.accountId = f.accountId AND v.ts <= f.ts) a,
    (SELECT count(*) AS version, last(state ORDER BY v.ts, v.seq) AS state
        FROM instrument_versions v
        WHERE v.account_type = f.account_type AND v.bank_acc_id = f.bank_acc_id AND v.ts <= f.ts) i
