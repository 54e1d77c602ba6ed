WITH gaps AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY bank_acc_id ORDER BY ts, seq) AS gap
    FROM card_transactions
),
numbered AS (
    SELECT *, sum(if(gap <= 1800000, 0, 1)) OVER own AS burst
    FROM gaps WINDOW own AS (PARTITION BY bank_acc_id ORDER BY ts, seq)
)
SELECT bank_acc_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_changes,
    max(value) AS peak_value, last(value ORDER BY ts, seq) AS closing_value
FROM numbered GROUP BY bank_acc_id, burst
