WITH months AS (
    SELECT account_type, bank_acc_id, strftime(unnest(generate_series(
        date_trunc('month', min(day)), (SELECT max(day) FROM changes), INTERVAL 1 MONTH)), '%Y-%m')
        AS month
    FROM changes GROUP BY account_type, bank_acc_id
),
statements AS (
    SELECT account_type, bank_acc_id, m.month,
        coalesce(last(value ORDER BY ts, seq) FILTER (t.month < m.month), 0) AS opening,
        sum(if(t.month = m.month AND amount > 0, amount, 0))::BIGINT AS increases,
        sum(if(t.month = m.month AND amount < 0, -amount, 0))::BIGINT AS decreases,
        opening + increases - decreases AS closing,
        count(*) FILTER (t.month = m.month) AS n_transactions
    FROM months m JOIN transactions t USING (account_type, bank_acc_id)
    GROUP BY account_type, bank_acc_id, m.month
)
SELECT accountId, statements.* FROM statements JOIN owners USING (account_type, bank_acc_id)
