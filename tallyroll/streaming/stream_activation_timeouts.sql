WITH watched AS (
    SELECT bank_acc_id, ts AS created_ts, ts + 604800000 AS deadline_ts
    FROM card_writes WHERE op = 'c'
    QUALIFY row_number() OVER (PARTITION BY bank_acc_id ORDER BY ts, seq) = 1 AND status = 'PENDING'
),
outcomes AS (
    SELECT w.*, min(ts) FILTER (status = 'ACTIVE' AND ts >= created_ts) AS activated_ts
    FROM watched w JOIN card_writes USING (bank_acc_id) GROUP BY ALL
)
SELECT * FROM outcomes
WHERE deadline_ts < (SELECT max(ts) FROM cards) AND coalesce(activated_ts > deadline_ts, true)
