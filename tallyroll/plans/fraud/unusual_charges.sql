WITH histories AS (
    SELECT seq, bank_acc_id, ts, amount, list_sort(list(amount) OVER (
        PARTITION BY bank_acc_id ORDER BY ts, seq ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING
    )) AS past
    FROM card_transactions WHERE amount > 0
)
SELECT seq, bank_acc_id, ts, amount, past[(len(past) + 1) // 2] AS usual_amount,
    len(past)::INTEGER AS n_history
FROM histories WHERE n_history >= 10 AND amount > 10 * usual_amount
