SELECT accountId, l.seq, bank_acc_id, l.ts, amount, count(*) AS n_contact_updates,
    max(a.ts) AS last_contact_ts
FROM ledger l JOIN account_writes a USING (accountId)
WHERE balance_diff <= -50000 AND op = 'u' AND coalesce(email, phone_number) IS NOT NULL
    AND l.ts - a.ts BETWEEN 0 AND 172800000
GROUP BY ALL
