WITH deleted AS (SELECT id FROM accounts GROUP BY id HAVING last(op ORDER BY ts, seq) = 'd'),
erased AS (
    SELECT 'accounts' AS feed, id FROM deleted
    UNION ALL
    SELECT if(account_type = 'credit_card', 'cards', 'savings_accounts'), bank_acc_id
    FROM owners LEFT JOIN deleted ON id = accountId
    GROUP BY account_type, bank_acc_id HAVING count(id) = count(*)
)
SELECT feed, id, count(*) AS n_rows, max(ts) AS last_ts
FROM log_rows JOIN erased USING (feed, id) GROUP BY ALL
