WITH created AS (
    SELECT bank_acc_id, min(ts) AS created_ts FROM card_writes WHERE op = 'c' GROUP BY 1
),
activated AS (
    SELECT bank_acc_id, min(ts) AS activated_ts FROM created JOIN card_writes USING (bank_acc_id)
    WHERE status = 'ACTIVE' AND ts >= created_ts GROUP BY 1
),
used AS (
    SELECT bank_acc_id, min(ts) AS used_ts FROM activated JOIN card_transactions USING (bank_acc_id)
    WHERE amount > 0 AND ts >= activated_ts GROUP BY 1
),
repaid AS (
    SELECT bank_acc_id, min(ts) AS repaid_ts FROM used JOIN card_transactions USING (bank_acc_id)
    WHERE amount < 0 AND ts >= used_ts GROUP BY 1
)
SELECT strftime(epoch_ms(created_ts), '%Y-%m') AS cohort_month, count(*) AS n_created,
    count(activated_ts) AS n_activated, count(used_ts) AS n_used, count(repaid_ts) AS n_repaid,
    list_sort(list(activated_ts - created_ts))[(count(activated_ts) + 1) // 2]
        AS median_activation_ms
FROM created LEFT JOIN activated USING (bank_acc_id) LEFT JOIN used USING (bank_acc_id)
LEFT JOIN repaid USING (bank_acc_id) GROUP BY cohort_month
