WITH months AS (
    SELECT bank_acc_id, unnest(generate_series(date_trunc('month', min(day)),
        (SELECT max(day) FROM savings_transactions), INTERVAL 1 MONTH)) AS first_day
    FROM savings_transactions GROUP BY bank_acc_id
),
instants AS (
    SELECT bank_acc_id, ts, seq, if(op = 'u', balance, NULL) AS balance,
        if(isfinite(interest_rate_percent), interest_rate_percent, NULL) AS rate
    FROM savings_writes
    UNION ALL
    SELECT bank_acc_id, epoch_ms(unnest([first_day, first_day + INTERVAL 1 MONTH])),
        NULL, NULL, NULL
    FROM months
),
stretches AS (
    SELECT bank_acc_id, date_trunc('month', epoch_ms(ts)) AS first_day,
        coalesce(last_value(balance IGNORE NULLS) OVER own, 0)::HUGEINT AS balance,
        coalesce(last_value(rate IGNORE NULLS) OVER own, 0) AS rate,
        lead(ts) OVER own - ts AS length
    FROM instants WINDOW own AS (PARTITION BY bank_acc_id ORDER BY ts, seq)
)
SELECT bank_acc_id, strftime(first_day, '%Y-%m') AS month,
    sum(balance * length) / sum(length) AS average_balance,
    sum(greatest(balance, 0) * rate / 100 * length / 31536000000) AS interest
FROM stretches JOIN months USING (bank_acc_id, first_day) GROUP BY ALL
