WITH lone AS (
    SELECT * FROM transactions WHERE amount <> 0
    QUALIFY count(*) OVER (PARTITION BY account_type, bank_acc_id, amount, month) = 1
),
runs AS (
    SELECT *, year(day) * 12 + month(day)
        - row_number() OVER (PARTITION BY account_type, bank_acc_id, amount ORDER BY day) AS run
    FROM lone
),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY account_type, bank_acc_id, amount, run, day(day)) AS n
    FROM runs
)
SELECT account_type, bank_acc_id, amount, min(month) AS first_month, max(month) AS last_month,
    count(*)::INTEGER AS n_months, first(day(day) ORDER BY n DESC, day(day))::INTEGER AS usual_day
FROM counted GROUP BY account_type, bank_acc_id, amount, run HAVING count(*) >= 3
