WITH starts AS (
    SELECT * FROM link_updates
    QUALIFY instrument_key IS DISTINCT FROM
        lag(instrument_key) OVER (PARTITION BY account_type, accountId ORDER BY ts, seq)
)
SELECT account_type, seq, accountId, instrument_key, ts AS valid_from,
    lead(ts) OVER own AS valid_to,
    CASE lead(instrument_key) OVER own = '' WHEN true THEN 'unlink' WHEN false THEN 'replacement'
    END AS ended_by
FROM starts
WINDOW own AS (PARTITION BY account_type, accountId ORDER BY ts, seq)
QUALIFY instrument_key <> ''
