WITH as_updates AS (
    SELECT 'accounts' AS feed, id, op, seq, CASE
        WHEN "set".card_id <> '' OR "set".savings_account_id <> '' THEN 'link'
        WHEN "set".card_id = '' OR "set".savings_account_id = '' THEN 'unlink'
        ELSE 'other_update' END AS effect
    FROM account_log
    UNION ALL
    SELECT 'cards', id, op, seq, CASE
        WHEN "set".credit_used IS NULL THEN 'other_update'
        WHEN id IN (SELECT bank_acc_id FROM owners WHERE account_type = 'credit_card')
            THEN 'posted'
        ELSE 'unowned' END
    FROM card_log
    UNION ALL
    SELECT 'savings_accounts', id, op, seq, CASE
        WHEN "set".balance IS NULL THEN 'other_update'
        WHEN id IN (SELECT bank_acc_id FROM owners WHERE account_type = 'saving_account')
            THEN 'posted'
        ELSE 'unowned' END
    FROM savings_log
),
outcomes AS (
    SELECT feed, id, CASE
        WHEN row_number() OVER (PARTITION BY feed, seq) > 1 THEN 'repeat'
        WHEN op = 'c' THEN 'create'
        WHEN op = 'u' THEN effect
        ELSE 'other_op' END AS outcome
    FROM as_updates
)
SELECT feed, outcome, count(*) AS n_rows, count(DISTINCT id) AS n_ids FROM outcomes GROUP BY ALL
