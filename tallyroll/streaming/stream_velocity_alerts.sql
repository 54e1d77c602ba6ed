SELECT bank_acc_id, floor(ts / 300000)::BIGINT * 300000 - back AS window_start,
    count(*) AS n_changes, max(value) - min(value) AS value_range
FROM card_transactions, (VALUES (0), (300000)) slides(back) GROUP BY ALL HAVING count(*) >= 8
