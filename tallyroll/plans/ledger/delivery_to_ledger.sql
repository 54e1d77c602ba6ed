WITH records AS (
    SELECT path, feed, NULL AS seq, doc FROM sound_files
    UNION ALL SELECT NULL, 'accounts', seq, to_json(r) FROM accounts r
    WHERE id IN (SELECT id FROM sound_files)
    UNION ALL SELECT NULL, 'cards', seq, to_json(r) FROM cards r
    WHERE id IN (SELECT id FROM sound_files)
    UNION ALL SELECT NULL, 'savings_accounts', seq, to_json(r) FROM savings r
    WHERE id IN (SELECT id FROM sound_files)
),
fields AS (SELECT *, doc ->> ('$.' || field) AS text FROM records JOIN declared USING (feed)),
contents AS (
    SELECT path, feed, seq, list(
        if(kind = 'number', try_cast(text AS DOUBLE)::VARCHAR, text) ORDER BY field) AS content
    FROM fields WHERE kind <> 'object' GROUP BY ALL
),
added AS (
    SELECT * FROM sound_files WHERE path IN (
        SELECT min(path) FROM contents GROUP BY feed, content HAVING count(seq) = 0)
),
kinds(feed, account_type, key_field, value_field) AS (
    VALUES ('cards', 'credit_card', 'card_id', 'credit_used'),
        ('savings_accounts', 'saving_account', 'savings_account_id', 'balance')
),
linked AS (
    SELECT account_type, accountId, instrument_key FROM links
    UNION SELECT account_type, id, doc ->> ('$.set.' || key_field)
    FROM added, kinds WHERE added.feed = 'accounts' AND op = 'u'
),
created AS (
    SELECT account_type, bank_acc_id, instrument_key FROM openings
    UNION SELECT account_type, id, nullif(doc ->> ('$.data.' || key_field), '')
    FROM added JOIN kinds USING (feed) WHERE op = 'c'
),
owned AS (
    SELECT DISTINCT account_type, bank_acc_id, accountId
    FROM linked JOIN created USING (account_type, instrument_key)
),
valued AS (
    SELECT account_type, bank_acc_id, ts, seq, NULL AS path, value::DECIMAL(22, 2) AS value
    FROM changes
    UNION ALL SELECT account_type, id, ts, NULL, path,
        try_cast(doc ->> ('$.set.' || value_field) AS DECIMAL(22, 2))
    FROM added JOIN kinds USING (feed) WHERE op = 'u'
),
moved AS (
    SELECT *, value - lag(value, 1, 0) OVER (
        PARTITION BY account_type, bank_acc_id ORDER BY ts, seq NULLS LAST, path) AS amount
    FROM valued WHERE value IS NOT NULL
)
SELECT accountId, bank_acc_id, ts AS transaction_time,
    strftime(epoch_ms(ts - ts % 1000), '%Y-%m-%d %H:%M:%S') AS friendly_date,
    if(account_type = 'credit_card', amount, 0)::DECIMAL(22, 2) AS card_used_diff,
    if(account_type = 'credit_card', 0, amount)::DECIMAL(22, 2) AS balance_diff
FROM moved JOIN owned USING (account_type, bank_acc_id)
