WITH events AS (
    SELECT seq, bank_acc_id, ts,
        lag(interest_rate_percent) OVER (PARTITION BY bank_acc_id ORDER BY ts, seq) AS old_rate,
        interest_rate_percent AS new_rate
    FROM savings_writes WHERE isfinite(interest_rate_percent)
    QUALIFY op = 'u' AND old_rate <> new_rate
)
SELECT e.*,
    sum(if(t.ts >= e.ts - 2592000000 AND t.ts < e.ts, amount, 0))::BIGINT AS flow_before,
    sum(if(t.ts >= e.ts AND t.ts < e.ts + 2592000000, amount, 0))::BIGINT AS flow_after
FROM events e LEFT JOIN savings_transactions t USING (bank_acc_id) GROUP BY ALL
