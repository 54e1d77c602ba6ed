WITH fields AS (
    SELECT *, doc ->> ('$.' || field) AS text FROM sound_files JOIN declared USING (feed)
),
contents AS (
    SELECT path, feed, id, op, ts, landed_ts, list(
        if(kind = 'number', try_cast(text AS DOUBLE)::VARCHAR, text) ORDER BY field) AS content
    FROM fields WHERE kind <> 'object' GROUP BY ALL
),
originals AS (FROM contents QUALIFY path = min(path) OVER (PARTITION BY feed, content))
SELECT feed, row_number() OVER (PARTITION BY feed ORDER BY path) AS seq, id, op, ts, landed_ts
FROM originals
