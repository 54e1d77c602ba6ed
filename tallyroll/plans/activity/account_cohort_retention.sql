WITH members AS (
    SELECT accountId, date_trunc('month', epoch_ms(min(ts))) AS cohort
    FROM account_writes WHERE op = 'c' GROUP BY accountId
),
member_months AS (
    SELECT *, unnest(generate_series(cohort, (SELECT max(day) FROM changes), INTERVAL 1 MONTH))
        AS first_day
    FROM members
),
active AS (
    SELECT DISTINCT accountId, date_trunc('month', day) AS first_day, true AS moved
    FROM ledger WHERE amount <> 0
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month,
    date_diff('month', cohort, first_day)::INTEGER AS month_offset, count(*) AS cohort_size,
    count(moved) AS n_active
FROM member_months LEFT JOIN active USING (accountId, first_day) GROUP BY ALL
