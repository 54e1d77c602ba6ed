WITH objects AS (
    SELECT feed, path, landed_ts, level, doc -> location AS object
    FROM documents, (VALUES ('', '$'), ('data.', '$.data'), ('set.', '$.set')) l(level, location)
    WHERE feed IS NOT NULL
),
members AS (
    SELECT feed, objects.path, landed_ts, level || m.key AS field, CASE
        WHEN m.type = 'VARCHAR' THEN 'string'
        WHEN m.type IN ('BIGINT', 'UBIGINT') THEN 'integer'
        WHEN m.type = 'DOUBLE' THEN 'fraction'
        ELSE lower(m.type) END AS json_type
    FROM objects, json_each(object) m WHERE json_type(object) = 'OBJECT'
)
SELECT feed, field, json_type, count(DISTINCT path) AS n_files, min(landed_ts) AS first_landed_ts,
    max(landed_ts) AS last_landed_ts, kind IS NOT NULL AS declared
FROM members LEFT JOIN declared USING (feed, field) GROUP BY ALL
