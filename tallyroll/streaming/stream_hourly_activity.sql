WITH records AS (SELECT DISTINCT *, landed_ts - ts > 86400000 AS late FROM log_rows)
SELECT feed, epoch_ms(date_trunc('hour', epoch_ms(ts))) AS hour_start,
    count(*) FILTER (NOT late AND op = 'c') AS n_creates,
    count(*) FILTER (NOT late AND op = 'u') AS n_updates,
    count(*) FILTER (NOT late AND op NOT IN ('c', 'u')) AS n_other,
    count(*) FILTER (late) AS n_late
FROM records GROUP BY ALL
