WITH RECURSIVE calendar AS (
    SELECT bank_acc_id, strftime(unnest(generate_series(date_trunc('month', min(day)),
        (SELECT max(day) FROM card_transactions), INTERVAL 1 MONTH)), '%Y-%m') AS month
    FROM card_transactions GROUP BY bank_acc_id
),
months AS (
    SELECT bank_acc_id, c.month, sum(amount) FILTER (t.month <= c.month)::BIGINT AS debt,
        coalesce(sum(amount) FILTER (t.month < c.month), 0) > 0
            AND count(*) FILTER (t.month = c.month AND amount < 0) = 0 AS missed
    FROM calendar c JOIN card_transactions t USING (bank_acc_id) GROUP BY ALL
),
staged AS (
    SELECT *, CASE WHEN NOT missed THEN 0 WHEN NOT lag(missed) OVER own THEN 1
        WHEN NOT lag(missed, 2) OVER own THEN 2 ELSE 3 END AS stage
    FROM months WINDOW own AS (PARTITION BY bank_acc_id ORDER BY month)
),
moves AS (SELECT *, lead(stage) OVER (PARTITION BY bank_acc_id ORDER BY month) AS target FROM staged),
measured AS (
    SELECT stage, target, count(*) / sum(count(*)) OVER (PARTITION BY stage) AS rate
    FROM moves WHERE stage < 3 AND target IS NOT NULL GROUP BY stage, target
),
rates AS (
    SELECT stage, coalesce(target, stage) AS target, coalesce(rate, 1) AS rate
    FROM (VALUES (0), (1), (2), (3)) stages(stage) LEFT JOIN measured USING (stage)
),
rolled AS (
    SELECT stage, target, rate, 1 AS n FROM rates
    UNION ALL
    SELECT a.stage, b.target, sum(a.rate * b.rate), n + 1
    FROM rolled a JOIN rates b ON a.target = b.stage WHERE n < 12 GROUP BY a.stage, b.target, n
)
SELECT bank_acc_id, debt, stage, coalesce(rate, 0) AS default_probability,
    debt * default_probability AS expected_loss
FROM moves LEFT JOIN (SELECT stage, rate FROM rolled WHERE n = 12 AND target = 3) USING (stage)
WHERE target IS NULL AND debt > 0
