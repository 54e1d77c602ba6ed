SELECT split_part(path, '/', 1) AS folder, epoch_ms(f.landed_ts)::DATE AS day,
    count(id) AS n_landed, count(*) - count(id) AS n_rejected, count(DISTINCT id) AS n_ids,
    max(ts) AS max_ts
FROM feed_files f LEFT JOIN sound_files USING (path) GROUP BY ALL
