WITH given AS (
    SELECT path, split_part(field, '.', 2) AS member,
        last(doc ->> ('$.' || field) ORDER BY field) AS value
    FROM sound_files JOIN declared USING (feed)
    WHERE field LIKE '%.%' AND (doc ->> ('$.' || field)) IS NOT NULL GROUP BY ALL
),
payloads AS (SELECT path, map(list(member), list(value)) AS p FROM given GROUP BY ALL)
SELECT path, feed, epoch_ms(ts)::DATE AS day, id, op, ts,
    p['account_id'] AS account_id, p['name'] AS name, p['address'] AS address,
    p['email'] AS email, p['phone_number'] AS phone_number, p['card_id'] AS card_id,
    p['card_number'] AS card_number, p['credit_used']::DECIMAL(18, 2) AS credit_used,
    p['monthly_limit']::DECIMAL(18, 2) AS monthly_limit,
    p['savings_account_id'] AS savings_account_id, p['balance']::DECIMAL(18, 2) AS balance,
    p['interest_rate_percent']::DOUBLE AS interest_rate_percent, p['status'] AS status
FROM sound_files LEFT JOIN payloads USING (path)
