SELECT account_type, seq, bank_acc_id, ts, instrument_key FROM openings
