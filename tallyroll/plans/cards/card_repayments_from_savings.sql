WITH outflows AS (
    SELECT *, row_number() OVER (PARTITION BY accountId, ts, amount, account_type ORDER BY seq) AS k
    FROM ledger WHERE amount < 0
)
SELECT accountId, c.seq AS card_seq, c.bank_acc_id AS card_feed_id, ts, -amount AS paid,
    s.seq AS savings_seq, s.bank_acc_id AS savings_feed_id
FROM (FROM outflows WHERE account_type = 'credit_card') c
LEFT JOIN (FROM outflows WHERE account_type = 'saving_account') s USING (accountId, ts, amount, k)
