WITH latest AS (
    SELECT accountId, arg_max(COLUMNS(['name', 'address', 'email', 'phone_number']), (ts, seq))
    FROM account_writes GROUP BY accountId
),
people AS (
    SELECT accountId, nullif(regexp_replace(phone_number, '[^0-9]', '', 'g'), '') AS phone,
        nullif(trim(regexp_replace(lower(nfc_normalize(COLUMNS(['name', 'address', 'email']))),
            '[ \t\r\n]+', ' ', 'g'), ' '), '')
    FROM latest
),
contacts AS (
    FROM (UNPIVOT people ON address, email, phone INTO NAME kind VALUE detail)
    WHERE name IS NOT NULL
),
pairs AS (
    SELECT a.accountId AS left_id, b.accountId AS right_id, string_split(a.name, '') AS x,
        string_split(b.name, '') AS y, list_distinct(x || y) AS alphabet,
        count(*)::INTEGER AS n_shared
    FROM contacts a JOIN contacts b USING (kind, detail)
    WHERE a.accountId < b.accountId GROUP BY a.accountId, b.accountId, a.name, b.name
),
-- DuckDB measures edits in bytes, so each pair is first rewritten with one byte per character.
measured AS (
    SELECT left_id, right_id, levenshtein(
        array_to_string([chr(list_position(alphabet, c)) FOR c IN x], ''),
        array_to_string([chr(list_position(alphabet, c)) FOR c IN y], '')
    )::INTEGER AS name_distance, n_shared
    FROM pairs
)
SELECT * FROM measured WHERE name_distance <= 2
