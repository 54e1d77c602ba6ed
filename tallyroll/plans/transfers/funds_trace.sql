WITH RECURSIVE sources AS (
    SELECT t.payer_seq, t.payee_id, s.payer_seq AS origin_seq, s.payer_id AS origin_id
    FROM transfers t JOIN transfers s ON s.payee_id = t.payer_id AND s.ts < t.ts
    QUALIFY row_number() OVER (PARTITION BY t.payer_seq ORDER BY s.ts DESC, s.payer_seq DESC) = 1
        AND t.ts - s.ts <= 172800000 AND s.amount >= t.amount
),
trails AS (
    SELECT *, 1 AS hops FROM sources
    UNION ALL
    SELECT t.payer_seq, t.payee_id, s.origin_seq, s.origin_id, hops + 1
    FROM trails t JOIN sources s ON s.payer_seq = t.origin_seq
)
SELECT * FROM trails QUALIFY hops = max(hops) OVER (PARTITION BY payer_seq)
