WITH
-- A record is a row of a log, counted once.
accounts AS (SELECT DISTINCT * FROM account_log),
cards AS (SELECT DISTINCT * FROM card_log),
savings AS (SELECT DISTINCT * FROM savings_log),
log_rows AS (
    SELECT 'accounts' AS feed, id, op, ts, seq, landed_ts FROM account_log
    UNION ALL SELECT 'cards', id, op, ts, seq, landed_ts FROM card_log
    UNION ALL SELECT 'savings_accounts', id, op, ts, seq, landed_ts FROM savings_log
),
-- A write is a create or update, with the values that it gives to fields.
account_writes AS (
    SELECT id AS accountId, op, ts, seq, landed_ts, data.* FROM accounts WHERE op = 'c'
    UNION ALL BY NAME
    SELECT id AS accountId, op, ts, seq, landed_ts, "set".* FROM accounts WHERE op = 'u'
),
card_writes AS (
    SELECT id AS bank_acc_id, op, ts, seq, landed_ts, data.* FROM cards WHERE op = 'c'
    UNION ALL BY NAME
    SELECT id AS bank_acc_id, op, ts, seq, landed_ts, "set".* FROM cards WHERE op = 'u'
),
savings_writes AS (
    SELECT id AS bank_acc_id, op, ts, seq, landed_ts, data.* FROM savings WHERE op = 'c'
    UNION ALL BY NAME
    SELECT id AS bank_acc_id, op, ts, seq, landed_ts, "set".* FROM savings WHERE op = 'u'
),
instrument_writes AS (
    SELECT 'credit_card' AS account_type, card_id AS instrument_key, credit_used AS value, *
    FROM card_writes
    UNION ALL BY NAME
    SELECT 'saving_account' AS account_type, savings_account_id AS instrument_key,
        balance AS value, *
    FROM savings_writes
),
link_updates AS (
    SELECT 'credit_card' AS account_type, accountId, card_id AS instrument_key, ts, seq, landed_ts
    FROM account_writes WHERE card_id IS NOT NULL
    UNION ALL
    SELECT 'saving_account', accountId, savings_account_id, ts, seq, landed_ts
    FROM account_writes WHERE savings_account_id IS NOT NULL
),
links AS (SELECT * FROM link_updates WHERE instrument_key <> ''),
openings AS (
    SELECT account_type, bank_acc_id, instrument_key, ts, seq, landed_ts
    FROM instrument_writes WHERE instrument_key <> ''
),
matches AS (
    SELECT account_type, accountId, bank_acc_id, l.ts AS link_ts, l.seq AS link_seq,
        o.ts AS create_ts, greatest(l.landed_ts, o.landed_ts) AS landed_ts
    FROM links l JOIN openings o USING (account_type, instrument_key)
),
owners AS (SELECT DISTINCT account_type, bank_acc_id, accountId FROM matches),
changes AS (
    SELECT account_type, bank_acc_id, ts, seq, landed_ts, value,
        epoch_ms(ts)::DATE AS day, strftime(epoch_ms(ts), '%Y-%m') AS month,
        strftime(epoch_ms(ts - ts % 1000), '%Y-%m-%d %H:%M:%S') AS friendly_date
    FROM instrument_writes WHERE op = 'u' AND value IS NOT NULL
),
transactions AS (
    SELECT *, lag(value) OVER own AS previous_value, value - lag(value, 1, 0) OVER own AS amount
    FROM changes WINDOW own AS (PARTITION BY account_type, bank_acc_id ORDER BY ts, seq)
),
card_transactions AS (SELECT * FROM transactions WHERE account_type = 'credit_card'),
savings_transactions AS (SELECT * FROM transactions WHERE account_type = 'saving_account'),
ledger AS (
    SELECT *, ts AS transaction_time,
        if(account_type = 'credit_card', amount, 0) AS card_used_diff,
        if(account_type = 'saving_account', amount, 0) AS balance_diff
    FROM transactions JOIN owners USING (account_type, bank_acc_id)
),
paired AS (
    SELECT * FROM savings_transactions QUALIFY count(*) OVER (PARTITION BY ts, abs(amount)) = 2
),
transfers AS (
    SELECT a.seq AS payer_seq, a.bank_acc_id AS payer_id, b.seq AS payee_seq,
        b.bank_acc_id AS payee_id, a.ts, b.amount
    FROM paired a JOIN paired b ON a.ts = b.ts AND a.amount = -b.amount
    WHERE a.amount < 0 AND a.bank_acc_id <> b.bank_acc_id
),
-- The JSON kind of every declared field of the raw files.
declared AS (
    SELECT feed, unnest(fields) AS field, kind
    FROM (VALUES ('accounts'), ('cards'), ('savings_accounts')) feeds(feed)
    JOIN (VALUES
        (NULL, 'text', ['id', 'op']),
        (NULL, 'integer', ['ts']),
        (NULL, 'object', ['data', 'set']),
        ('accounts', 'text', [
            'data.account_id', 'data.address', 'data.email', 'data.name', 'data.phone_number',
            'set.address', 'set.card_id', 'set.email', 'set.phone_number',
            'set.savings_account_id']),
        ('cards', 'text', ['data.card_id', 'data.card_number', 'data.status', 'set.status']),
        ('cards', 'number', ['data.credit_used', 'data.monthly_limit', 'set.credit_used']),
        ('savings_accounts', 'text', ['data.savings_account_id', 'data.status']),
        ('savings_accounts', 'number', [
            'data.balance', 'data.interest_rate_percent', 'set.balance',
            'set.interest_rate_percent'])
    ) kinds(only_feed, kind, fields) ON coalesce(only_feed, feed) = feed
),
documents AS (
    SELECT *,
        if(regexp_full_match(path, '(accounts|cards|savings_accounts)/[^/]*\.json'),
            split_part(path, '/', 1), NULL) AS feed,
        if(json_type(try_cast(content AS JSON)) = 'OBJECT', try_cast(content AS JSON), NULL) AS doc
    FROM feed_files
),
mistyped AS (
    SELECT path FROM documents JOIN declared USING (feed)
    WHERE NOT list_contains(
        CASE kind
            WHEN 'text' THEN ['NULL', 'VARCHAR']
            WHEN 'object' THEN ['NULL', 'OBJECT']
            WHEN 'integer' THEN ['NULL', 'BIGINT', 'UBIGINT']
            ELSE ['NULL', 'BIGINT', 'UBIGINT', 'DOUBLE']
        END, coalesce(json_type(doc, '$.' || field), 'NULL'))
),
files AS (
    SELECT *, CASE
        WHEN feed IS NULL THEN 'stray_path'
        WHEN content IS NULL OR regexp_full_match(content, '[ \t\r\n]*') THEN 'empty'
        WHEN doc IS NULL THEN 'not_json'
        WHEN (doc ->> 'id') IS NULL OR (doc ->> 'op') IS NULL OR (doc ->> 'ts') IS NULL
            THEN 'missing_envelope'
        WHEN path IN (SELECT path FROM mistyped) THEN 'wrong_type'
    END AS reason
    FROM documents
),
sound_files AS (
    SELECT path, feed, landed_ts, doc, doc ->> 'id' AS id, doc ->> 'op' AS op,
        try_cast(doc ->> 'ts' AS BIGINT) AS ts
    FROM files WHERE reason IS NULL
)
