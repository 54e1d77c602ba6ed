WITH kinds(feed, key_field, value_field) AS (
    VALUES ('cards', 'card_id', 'credit_used'),
        ('savings_accounts', 'savings_account_id', 'balance')
),
linked AS (
    SELECT k.feed, f.id AS accountId, f.doc ->> ('$.set.' || key_field) AS business_key
    FROM sound_files f, kinds k WHERE f.feed = 'accounts' AND f.op = 'u'
),
created AS (
    SELECT feed, id, doc ->> ('$.data.' || key_field) AS business_key
    FROM sound_files JOIN kinds USING (feed) WHERE op = 'c'
),
owned AS (
    SELECT DISTINCT feed, id, accountId
    FROM linked JOIN created USING (feed, business_key) WHERE business_key <> ''
),
valued AS (
    SELECT feed, id, ts, path,
        try_cast(doc ->> ('$.set.' || value_field) AS DECIMAL(19, 2)) AS value
    FROM sound_files JOIN kinds USING (feed) WHERE op = 'u'
),
moved AS (
    SELECT *, value - lag(value, 1, 0) OVER (PARTITION BY feed, id ORDER BY ts, path) AS amount
    FROM valued WHERE value IS NOT NULL
)
SELECT accountId, id AS bank_acc_id, ts AS transaction_time,
    strftime(epoch_ms(ts - ts % 1000), '%Y-%m-%d %H:%M:%S') AS friendly_date,
    if(feed = 'cards', amount, 0)::DECIMAL(19, 2) AS card_used_diff,
    if(feed = 'cards', 0, amount)::DECIMAL(19, 2) AS balance_diff
FROM moved JOIN owned USING (feed, id)
