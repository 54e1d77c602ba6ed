WITH followed AS (
    SELECT *, lead(amount) OVER alike AS follower_amount, lead(seq) OVER alike AS follower_seq,
        lead(ts) OVER alike - ts AS gap_ms
    FROM card_transactions WINDOW alike AS (PARTITION BY bank_acc_id, abs(amount) ORDER BY ts, seq)
)
SELECT seq, bank_acc_id, ts, amount, CASE
    WHEN follower_amount < 0 AND gap_ms <= 2592000000 THEN 'reversed'
    WHEN follower_amount > 0 AND gap_ms <= 120000 THEN 'double' END AS kind, follower_seq, gap_ms
FROM followed WHERE amount > 0 AND kind IS NOT NULL
