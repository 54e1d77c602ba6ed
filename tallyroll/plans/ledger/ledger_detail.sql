SELECT account_type, seq, accountId, bank_acc_id, transaction_time, value, previous_value, amount
FROM ledger
