SELECT accountId, account_id, name, address, email, phone_number, card_id, savings_account_id,
    ts AS last_ts
FROM (
    SELECT accountId, arg_max(COLUMNS(* EXCLUDE (accountId)), (ts, seq))
    FROM account_writes GROUP BY accountId
)
