SELECT l.account_type, l.seq, accountId, l.instrument_key, l.ts AS link_ts, bank_acc_id,
    o.ts AS create_ts
FROM links l LEFT JOIN openings o ON o.account_type = l.account_type
    AND o.instrument_key = l.instrument_key AND abs(o.ts - l.ts) <= 86400000
QUALIFY row_number() OVER (PARTITION BY l.account_type, l.seq ORDER BY abs(o.ts - l.ts), o.seq) = 1
