SELECT seq, bank_acc_id, ts, amount,
    count(*) OVER (own RANGE 3599999 PRECEDING) AS n_1h,
    count(*) OVER (own RANGE 86399999 PRECEDING) AS n_24h,
    (sum(amount) OVER (own RANGE 86399999 PRECEDING))::BIGINT AS total_24h,
    (sum(amount) OVER (own RANGE 2591999999 PRECEDING))::BIGINT AS total_30d
FROM card_transactions WHERE amount > 0 WINDOW own AS (PARTITION BY bank_acc_id ORDER BY ts)
