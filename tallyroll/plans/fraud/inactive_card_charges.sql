SELECT t.seq, t.bank_acc_id, t.ts, amount, last(s.status ORDER BY s.ts, s.seq) AS status,
    max(s.ts) AS status_ts
FROM card_transactions t LEFT JOIN card_writes s
    ON s.bank_acc_id = t.bank_acc_id AND s.status IS NOT NULL AND (s.ts, s.seq) <= (t.ts, t.seq)
WHERE amount > 0
GROUP BY ALL HAVING last(s.status ORDER BY s.ts, s.seq) IS DISTINCT FROM 'ACTIVE'
