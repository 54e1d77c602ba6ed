WITH RECURSIVE ties AS (
    SELECT accountId, account_type AS kind, bank_acc_id AS detail FROM owners
    UNION
    SELECT accountId, 'email', nullif(translate(trim(email, ' '),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '')
    FROM account_writes
    UNION
    SELECT accountId, 'phone', nullif(regexp_replace(phone_number, '[^0-9]', '', 'g'), '')
    FROM account_writes
),
neighbours AS (
    SELECT DISTINCT a.accountId AS here, b.accountId AS there
    FROM ties a JOIN ties b USING (kind, detail)
),
reached AS (
    SELECT id AS accountId, id AS member FROM accounts
    UNION
    SELECT accountId, there FROM reached JOIN neighbours ON here = member
)
SELECT accountId, min(member) AS household_id, count(*) AS household_size FROM reached GROUP BY ALL
