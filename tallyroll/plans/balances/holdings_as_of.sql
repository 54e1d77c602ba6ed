WITH held AS (
    SELECT account_type, bank_acc_id, accountId,
        min(landed_ts) < epoch_ms(DATE '2024-10-01') AS known
    FROM matches WHERE greatest(link_ts, create_ts) < epoch_ms(DATE '2024-10-01') GROUP BY ALL
),
closing AS (
    SELECT account_type, bank_acc_id, last(value ORDER BY ts, seq) AS value,
        last(value ORDER BY ts, seq) FILTER (landed_ts < epoch_ms(DATE '2024-10-01')) AS known_value
    FROM changes WHERE ts < epoch_ms(DATE '2024-10-01') GROUP BY ALL
),
valued AS (
    SELECT accountId, account_type = 'credit_card' AS is_card, coalesce(value, 0) AS value,
        if(known, coalesce(known_value, 0), 0) AS known_value
    FROM held LEFT JOIN closing USING (account_type, bank_acc_id)
)
SELECT accountId, count(*) FILTER (is_card) AS n_cards, count(*) FILTER (NOT is_card) AS n_savings,
    sum(if(is_card, value, 0))::BIGINT AS card_total,
    sum(if(is_card, 0, value))::BIGINT AS savings_total,
    savings_total - card_total AS net,
    sum(if(is_card, -known_value, known_value))::BIGINT AS net_as_known
FROM valued GROUP BY accountId
