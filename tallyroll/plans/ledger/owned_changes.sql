SELECT account_type, seq, accountId, bank_acc_id, ts AS transaction_time, friendly_date, value
FROM changes JOIN owners USING (account_type, bank_acc_id)
