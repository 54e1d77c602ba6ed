WITH records AS (
    SELECT 'accounts' AS feed, id, op, ts, seq, landed_ts, data.account_id AS business_key,
        coalesce(data.account_id, data.address, data.email, data.name, data.phone_number)
            IS NOT NULL AS has_data,
        coalesce("set".address, "set".card_id, "set".email, "set".phone_number,
            "set".savings_account_id) IS NOT NULL AS has_set
    FROM accounts
    UNION ALL
    SELECT 'cards', id, op, ts, seq, landed_ts, data.card_id,
        coalesce(data.card_id, data.card_number, data.status) IS NOT NULL
            OR coalesce(data.credit_used, data.monthly_limit) IS NOT NULL,
        "set".credit_used IS NOT NULL OR "set".status IS NOT NULL
    FROM cards
    UNION ALL
    SELECT 'savings_accounts', id, op, ts, seq, landed_ts, data.savings_account_id,
        coalesce(data.savings_account_id, data.status) IS NOT NULL
            OR coalesce(data.balance, data.interest_rate_percent) IS NOT NULL,
        coalesce("set".balance, "set".interest_rate_percent) IS NOT NULL
    FROM savings
),
counted AS (
    SELECT *, count_if(op = 'c') OVER (PARTITION BY feed, id ORDER BY ts, seq) AS n_creates
    FROM records
),
checked AS (
    SELECT feed, seq, unnest([
        if(op NOT IN ('c', 'u'), 'unknown_op', NULL),
        if(op = 'c' AND coalesce(business_key, '') = '', 'create_without_key', NULL),
        if(op = 'u' AND NOT has_set, 'empty_update', NULL),
        if(op = 'c' AND has_set OR op = 'u' AND has_data, 'misplaced_payload', NULL),
        if(op = 'c' AND n_creates > 1, 'repeated_create', NULL),
        if(op = 'u' AND n_creates = 0, 'update_before_create', NULL),
        if(ts > landed_ts, 'future_time', NULL)]) AS rule, id
    FROM counted
)
SELECT * FROM checked WHERE rule IS NOT NULL
