WITH limited AS (
    SELECT bank_acc_id, ts, seq, credit_used - last_value(monthly_limit IGNORE NULLS)
        OVER (PARTITION BY bank_acc_id ORDER BY ts, seq) AS excess
    FROM card_writes QUALIFY op = 'u' AND credit_used IS NOT NULL
),
runs AS (
    SELECT *, lead(ts) OVER own AS next_ts, row_number() OVER own
        - row_number() OVER (PARTITION BY bank_acc_id, excess > 0 ORDER BY ts, seq) AS run
    FROM limited WINDOW own AS (PARTITION BY bank_acc_id ORDER BY ts, seq)
)
SELECT first(seq ORDER BY ts, seq) AS start_seq, bank_acc_id, min(ts) AS start_ts,
    last(next_ts ORDER BY ts, seq) AS end_ts, count(*) AS n_changes, max(excess) AS peak_excess
FROM runs WHERE excess > 0 GROUP BY bank_acc_id, run
