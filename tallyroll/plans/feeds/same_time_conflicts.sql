SELECT account_type, bank_acc_id, ts, count(*) AS n_changes, count(DISTINCT value) AS n_values,
    min(value) AS min_value, max(value) AS max_value, arg_max(value, seq) AS final_value
FROM changes GROUP BY ALL HAVING n_values > 1
