WITH balances AS (
    SELECT bank_acc_id, last(value ORDER BY ts, seq) AS balance
    FROM savings_transactions GROUP BY ALL HAVING balance > 0
),
banded AS (
    SELECT balance, ((row_number() OVER (ORDER BY balance DESC, bank_acc_id) - 1) * 100
        // count(*) OVER () + 1)::INTEGER AS band
    FROM balances
)
SELECT band, count(*) AS n_instruments, min(balance) AS min_balance,
    sum(balance)::BIGINT AS total_balance,
    sum(sum(balance)) OVER (ORDER BY band) / sum(sum(balance)) OVER () AS cumulative_share
FROM banded GROUP BY band
