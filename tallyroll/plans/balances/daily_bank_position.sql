WITH days AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM changes
),
held AS (
    SELECT account_type = 'credit_card' AS is_card, value, day AS since,
        lead(day, 1, DATE '9999-12-31')
            OVER (PARTITION BY account_type, bank_acc_id ORDER BY ts, seq) AS until
    FROM changes
)
SELECT day, sum(if(NOT is_card AND value > 0, value, 0))::BIGINT AS deposits,
    sum(if(NOT is_card AND value < 0, -value, 0))::BIGINT AS overdrafts,
    count(*) FILTER (NOT is_card AND value < 0) AS n_overdrawn,
    sum(if(is_card AND value > 0, value, 0))::BIGINT AS card_debt,
    count(*) FILTER (is_card AND value > 0) AS n_cards_in_debt
FROM days JOIN held ON since <= day AND day < until GROUP BY day
