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
judged AS (
    SELECT path, CASE
        WHEN count(seq) OVER equal > 0 THEN 'known'
        WHEN path > min(path) OVER equal THEN 'copy'
        ELSE 'insert' END AS action
    FROM contents WINDOW equal AS (PARTITION BY feed, content)
)
SELECT path, feed, id, ts, action FROM sound_files JOIN judged USING (path)
