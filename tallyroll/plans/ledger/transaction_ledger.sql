SELECT accountId, bank_acc_id, transaction_time, friendly_date, card_used_diff, balance_diff
FROM ledger
