SELECT path, reason, length(content) AS n_chars, landed_ts FROM files WHERE reason IS NOT NULL
