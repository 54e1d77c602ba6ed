SELECT account_type, bank_acc_id, arg_max(w.value, (ts, seq)) AS value,
    max(ts) FILTER (w.value IS NOT NULL) AS value_ts, arg_max(status, (ts, seq)) AS status,
    max(ts) AS last_ts
FROM instrument_writes w GROUP BY ALL
