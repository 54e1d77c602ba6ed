WITH records AS (SELECT *, count(*) AS copies FROM log_rows GROUP BY ALL),
judged AS (
    SELECT feed, epoch_ms(landed_ts)::DATE AS day, copies, landed_ts - ts AS delay,
        max(ts) OVER (PARTITION BY feed, id ORDER BY seq) > ts AS out_of_order
    FROM records
)
SELECT feed, day, sum(copies)::BIGINT AS n_rows, count(*) AS n_records,
    count(*) FILTER (delay > 3600000) AS n_late,
    list(delay ORDER BY delay)[(95 * count(*) + 99) // 100] AS p95_delay_ms,
    max(delay) AS max_delay_ms, count(*) FILTER (out_of_order) AS n_out_of_order
FROM judged GROUP BY feed, day
