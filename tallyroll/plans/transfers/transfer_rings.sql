WITH RECURSIVE paths AS (
    SELECT [payer_seq] AS seqs, [payer_id] AS payers, payee_id AS holder, ts AS start_ts,
        ts AS end_ts, amount AS sent, amount AS returned
    FROM transfers
    UNION ALL
    SELECT list_append(seqs, payer_seq), list_append(payers, payer_id), payee_id, start_ts, ts,
        sent, amount
    FROM paths JOIN transfers ON payer_id = holder
    WHERE len(seqs) < 4 AND NOT list_contains(payers, payer_id) AND ts > end_ts
        AND ts - start_ts <= 259200000 AND amount <= returned AND 10 * amount >= 9 * returned
)
SELECT array_to_string(seqs, ',') AS payer_seqs, holder AS origin_id,
    len(seqs)::INTEGER AS n_transfers, start_ts, end_ts, sent, returned
FROM paths WHERE holder = payers[1]
