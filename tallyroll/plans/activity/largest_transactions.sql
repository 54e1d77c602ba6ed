SELECT accountId, month, (row_number() OVER (
        PARTITION BY accountId, month ORDER BY abs(amount) DESC, ts, account_type, seq
    ))::INTEGER AS place, bank_acc_id, account_type, transaction_time, amount
FROM ledger WHERE amount <> 0 QUALIFY place <= 3
