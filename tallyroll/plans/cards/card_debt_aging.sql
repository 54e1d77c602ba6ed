WITH newest_first AS (
    SELECT bank_acc_id, ts, amount, first_value(value) OVER back AS debt,
        sum(greatest(amount, 0)) OVER back - amount AS charged_later,
        ((SELECT max(ts) FROM cards) - ts) // 86400000 AS age
    FROM card_transactions WINDOW back AS (PARTITION BY bank_acc_id ORDER BY ts DESC, seq DESC)
),
remainders AS (
    SELECT *, least(amount, debt - charged_later) AS unpaid
    FROM newest_first WHERE amount > 0 AND debt > charged_later
)
SELECT bank_acc_id, debt, sum(if(age < 30, unpaid, 0))::BIGINT AS days_0_29,
    sum(if(age BETWEEN 30 AND 59, unpaid, 0))::BIGINT AS days_30_59,
    sum(if(age BETWEEN 60 AND 89, unpaid, 0))::BIGINT AS days_60_89,
    sum(if(age >= 90, unpaid, 0))::BIGINT AS days_90_plus, min(ts) AS oldest_unpaid_ts
FROM remainders GROUP BY ALL
