SELECT row_number() OVER (ORDER BY ts, bank_acc_id, seq, account_type, accountId) AS row_no,
    accountId, bank_acc_id, transaction_time, friendly_date, card_used_diff, balance_diff
FROM ledger
