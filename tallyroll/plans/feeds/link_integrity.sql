WITH instruments AS (
    SELECT 'credit_card' AS account_type, id AS bank_acc_id FROM cards
    UNION SELECT 'saving_account', id FROM savings
)
SELECT account_type, 'dangling_key' AS finding, instrument_key AS subject,
    count(DISTINCT accountId) AS n
FROM links ANTI JOIN openings USING (account_type, instrument_key) GROUP BY ALL
UNION ALL
SELECT account_type, 'reused_key', instrument_key, count(DISTINCT bank_acc_id) AS n
FROM openings GROUP BY ALL HAVING n > 1
UNION ALL
SELECT account_type, 'unowned', bank_acc_id, count(seq)
FROM instruments ANTI JOIN owners USING (account_type, bank_acc_id)
LEFT JOIN changes USING (account_type, bank_acc_id) GROUP BY ALL
UNION ALL
SELECT account_type, 'shared', bank_acc_id, count(*) AS n FROM owners GROUP BY ALL HAVING n > 1
