WITH active AS (
    SELECT bank_acc_id, day, last(value ORDER BY ts, seq) AS closing, min(value) AS lowest,
        count(*) AS n
    FROM savings_transactions GROUP BY ALL
),
days AS (
    SELECT bank_acc_id, unnest(generate_series(
        min(day), (SELECT max(day) FROM active), INTERVAL 1 DAY))::DATE AS day
    FROM active GROUP BY bank_acc_id
),
filled AS (
    SELECT *, last_value(closing IGNORE NULLS) OVER (PARTITION BY bank_acc_id ORDER BY day)
        AS closing_balance
    FROM days LEFT JOIN active USING (bank_acc_id, day)
)
SELECT bank_acc_id, day, closing_balance,
    least(lowest, lag(closing_balance) OVER (PARTITION BY bank_acc_id ORDER BY day))
        AS lowest_balance,
    coalesce(n, 0) AS n_changes
FROM filled
