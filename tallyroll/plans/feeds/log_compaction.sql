WITH payloads AS (
    SELECT 'accounts' AS feed, id, op, ts, seq, to_json(r) AS doc FROM accounts r
    UNION ALL SELECT 'cards', id, op, ts, seq, to_json(r) FROM cards r
    UNION ALL SELECT 'savings_accounts', id, op, ts, seq, to_json(r) FROM savings r
),
suppliers AS (
    SELECT * FROM payloads JOIN declared USING (feed)
    WHERE ts < epoch_ms(DATE '2024-07-01') AND (doc ->> ('$.' || field)) IS NOT NULL
        AND (op = 'c' AND field LIKE 'data.%' OR op = 'u' AND field LIKE 'set.%')
    QUALIFY row_number() OVER (
        PARTITION BY feed, id, split_part(field, '.', 2) ORDER BY ts DESC, seq DESC) = 1
)
SELECT feed, seq, id, op, ts, 'state' AS reason FROM suppliers
UNION
SELECT feed, seq, id, op, ts, 'recent' FROM log_rows WHERE ts >= epoch_ms(DATE '2024-07-01')
