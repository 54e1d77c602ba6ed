SELECT seq, bank_acc_id, ts, if(value < 0, 'overdrawn', 'recovered') AS alert,
    lag(value, 1, 0) OVER (PARTITION BY bank_acc_id ORDER BY ts, seq) AS previous_balance,
    value AS balance
FROM savings_transactions WHERE landed_ts - ts <= 86400000
QUALIFY (previous_balance < 0) <> (balance < 0)
