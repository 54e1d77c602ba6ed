WITH statements AS (
    SELECT 'credit_card' AS account_type, seq, id, ts, op, data.credit_used AS stated_value
    FROM cards
    UNION ALL SELECT 'saving_account', seq, id, ts, op, data.balance FROM savings
),
compared AS (
    SELECT s.account_type, s.seq, s.id AS bank_acc_id, s.ts, s.op, stated_value,
        coalesce(sum(amount), 0)::BIGINT AS ledger_value
    FROM statements s LEFT JOIN transactions t
        ON t.account_type = s.account_type AND t.bank_acc_id = s.id
        AND (t.ts, t.seq) <= (s.ts, s.seq)
    WHERE stated_value IS NOT NULL GROUP BY ALL
)
SELECT *, stated_value - ledger_value AS difference
FROM compared WHERE stated_value <> ledger_value
